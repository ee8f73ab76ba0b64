"""A versioned Parquet table with atomic commits.

Each write creates a directory named after the version range it covers, and becomes visible only
once Spark marks it complete. A delta covers just its own version, so small batches are cheap to
write. An interrupted write leaves the previous version readable, and rewriting a committed version
is a no-op, which makes restarts idempotent. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casewatch import files
from casewatch.operators.changes import latest_per_key
from casewatch.operators.ranking import sort_by

# Merges the rows of a base commit with the deltas written after it.
Merge = Callable[[DataFrame, DataFrame], DataFrame]

_COMMIT_DIR_PATTERN = re.compile(r"v(\d+)-(\d+)-[0-9a-f]+")
# A commit is compacted only once the later commits reach this fraction of its size.
_COMPACTION_RATIO = 0.25
CHEAP_MERGE_BYTES = 64 * 2**20
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 500,
    "parquet.block.size": 16 * 2**20,
}


def upsert_by(*keys: str) -> Merge:
    """Return a merge function that keeps the row with the highest `version` per key. Keys must be non-null."""

    def merge(base: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = base.join(updates.select(*keys), list(keys), "left_anti")
        return unchanged.unionByName(latest_per_key(updates, keys, ["version"]))

    return merge


@dataclass(frozen=True)
class _Commit:
    first_version: int
    version: int
    folder: str


def _resolve_write_version(
    commits: list[_Commit], requested_version: int | None
) -> int | None:
    """Return the requested version (default: the next one), or None if the table has already reached it."""
    next_version = commits[-1].version + 1 if commits else 0
    if requested_version is None:
        return next_version
    return requested_version if requested_version >= next_version else None


class StoredTable:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Merge | None = None,
        max_folders: int = 16,
        order: str | None = None,
    ):
        """Without `merge`, rows are only appended. A read opens at most `max_folders` commit directories.

        If `order` is set, files are sorted by that column and use small Parquet pages to enable data skipping.
        """
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge
        self._max_folders = max_folders
        self._order = order
        self._own = files.TempFolderManager(spark, folder)

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if there are no commits."""
        commits = self._commits()
        return commits[-1].version if commits else None

    def read(
        self,
        *,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding `before`, which must be the latest or next version.

        `only` filters the rows to a subset of keys before deltas are merged.
        """
        commits = self._commits(before)
        if self._merge is None or len(commits) <= 1:
            return only(self._load(commits))
        return self._merge(only(self._load(commits[:1])), only(self._load(commits[1:])))

    def read_unmerged(self, *, before: int | None = None) -> DataFrame:
        """Read all rows as written, for queries whose results do not depend on the merge."""
        return self._load(self._commits(before))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `df`, committing it as `version` (default: the next one)."""
        version = _resolve_write_version(self._commits(), version)
        if version is not None:
            self._write(df, 0, version)

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Append or merge `df` as `version` (default: the next one). For keyed tables, `df` must have unique keys."""
        commits = self._commits()
        version = _resolve_write_version(commits, version)
        if version is None:
            return
        if len(commits) < self._max_folders and not self._merges_too_much(commits):
            self._write(df, version, version)
        else:
            base_commit, *delta_commits = self._worth_rewriting(commits)
            merge = self._merge or DataFrame.unionByName
            deltas = self._load(delta_commits).unionByName(df.to(self._schema))
            self._write(
                merge(self._load([base_commit]), deltas),
                base_commit.first_version,
                version,
            )

    def superseded(self) -> list[str]:
        """List obsolete commit directories. Those from earlier runs are left for a retention job to delete."""
        retained_dirs = self._needed()
        current_version = self.version or 0
        return [
            commit.folder
            for commit in self._folders()
            if commit.version < current_version and commit.folder not in retained_dirs
        ]

    def _folders(self) -> list[_Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_DIR_PATTERN.fullmatch,
                files.list_names(self._spark, self._folder),
            ),
        )
        commits = [
            _Commit(int(match[1]), int(match[2]), files.child(self._folder, match[0]))
            for match in matches
        ]
        return sorted(commits, key=lambda commit: commit.version)

    def _commits(self, before: int | None = None) -> list[_Commit]:
        """Return the completed commits that together cover each version exactly once, oldest first."""
        commits = []
        for commit in reversed(self._folders()):
            if (before is None or commit.version < before) and files.is_complete(
                self._spark, commit.folder
            ):
                commits.append(commit)
                before = commit.first_version
        return commits[::-1]

    def _merges_too_much(self, commits: list[_Commit]) -> bool:
        """Return whether the deltas, which are merged on every read, are too large relative to the base commit."""
        if self._merge is None or len(commits) < 2:
            return False
        base_size, *delta_sizes = (
            files.size(self._spark, commit.folder) for commit in commits
        )
        return sum(delta_sizes) >= max(_COMPACTION_RATIO * base_size, CHEAP_MERGE_BYTES)

    def _worth_rewriting(self, commits: list[_Commit]) -> list[_Commit]:
        """Select the latest commits for compaction, skipping older ones far larger than all later commits combined."""
        sizes = [files.size(self._spark, commit.folder) for commit in commits]
        candidate_indices = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= _COMPACTION_RATIO * size
        )
        return commits[next(candidate_indices, -1) :]

    def _needed(self) -> set[str]:
        """Return the directories of the current snapshot and the previous one, kept for replays and slow readers."""
        current_commits = self._commits()
        previous_commits = (
            self._commits(before=current_commits[-1].version) if current_commits else []
        )
        return {commit.folder for commit in current_commits + previous_commits}

    def _load(self, commits: list[_Commit]) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(
            *[commit.folder for commit in commits]
        )
        return df if commits else df.limit(0)

    def _write(self, df: DataFrame, first_version: int, version: int) -> None:
        df = df.to(self._schema)
        if self._order:
            # Compacted commits are large and long-lived, so range partitioning their files is worth the cost.
            df = (
                sort_by(df, self._order)
                if first_version < version
                else df.sortWithinPartitions(self._order)
            )
        self._own.write(
            df,
            f"v{first_version:08d}-{version:08d}",
            _SMALL_PAGE_OPTIONS if self._order else None,
        )
        if first_version < version:
            self._own.remove(keep=self._needed())
