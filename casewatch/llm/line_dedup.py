"""Deduplicate repeated passages using line-level content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk ends wherever that hash is a local
minimum (Bjørner, Blass and Gurevich, "Content-dependent chunking for differential compression", 2010).
A boundary depends only on nearby lines, so a passage is chunked the same way regardless of its position.

The lines at either end of a passage share their chunks with the surrounding text. They are covered by bridges:
additional, possibly overlapping chunks, each just long enough to count as a passage. All bridges are hashed, but
their content is fetched only where the duplicate chunks leave lines uncovered.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.columns import (
    bind,
    positional_names,
    stash_columns,
    document_key,
    indices,
    restore_columns,
    text_or_empty,
)
from casewatch.llm.crowds import HotKeyGroups
from casewatch.operators.joins import look_up
from casewatch.session import materialize, get_shuffle_partitions, staging

_FREQUENT_CHUNK_THRESHOLD = 8


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. Blank lines are not counted; they are attached to the preceding line.

    window: number of lines covered by the rolling hash.
    reach: radius, in lines, within which a boundary has the minimum hash. Chunks are longer than this and
        average 2 * reach + 1 lines.
    max_lines: split interval for longer runs with no boundary, such as a run of identical lines.
    passage_words: a repeated run of lines with more words than this is removed entirely, regardless of chunk
        boundaries and even if it is a single line. If None, only the chunks between boundaries are compared.
    """

    window: int = 2
    reach: int = 1
    max_lines: int = 16
    passage_words: int | None = 50

    def __post_init__(self):
        if self.window < 1 or self.reach < 1 or self.max_lines < 2:
            raise ValueError(
                "window and reach must be at least 1, and max_lines at least 2"
            )


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Remove every chunk whose exact content occurs earlier in the corpus, ordered by id and then by line.

    Returns every row with its text deduplicated, plus `removed_lines`: the zero-based numbers of the removed
    lines. Lines are split on line feeds. The first occurrence of a line is always kept, so no content is lost.

    Null and empty texts are unchanged. A fully duplicated text becomes empty, unless it is a single short line.
    Null ids sort last. Rows with the same id and text are treated as one document and get the same result;
    different texts with the same id are ordered by hash. Empty input produces empty output. An existing
    `removed_lines` column is overwritten; all other columns pass through, including nulls.
    """
    key = document_key(docs, id_column, text_column)
    hot_keys = HotKeyGroups(
        docs, id_column, stash_columns(docs, key=key), F.xxhash64("key")
    )
    # Compute the key in its own select. Alongside the generator, the full text would be rehashed for every chunk.
    keyed_docs = hot_keys.thinned(
        docs.select(key, text_or_empty(text_column)).toDF("key", "text")
    )
    matches = _find_hash_matches(
        keyed_docs.select("key", F.inline(extract_chunks(F.col("text"), chunking)))
    )

    # Read the text through a struct of the whole row so all joins need the same columns and reuse one shuffle.
    text_index = [name.lower() for name in docs.columns].index(text_column.lower())
    text = bind(
        F.struct(*positional_names(docs)),
        lambda row: row[positional_names(docs)[text_index]],
    )
    salted_rows = hot_keys.dealt()

    def with_content(lines: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: F.struct(
                span.alias("span"), _content(lines, span).alias("content")
            ),
        )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        span_contents = F.inline(
            F.when(F.col("spans").isNotNull(), bind(_split_lines(text), with_content))
        )
        originals = _first_occurrences(
            hot_keys.look_up(salted_rows, candidates, "key").select(
                "key", span_contents
            )
        )
        return candidates.join(originals, "key", "left").withColumn(
            "lines", _repeated_lines("spans", "originals")
        )

    verified = verify_candidates(materialize(_candidate_spans(matches)))
    reverified = verify_candidates(_collision_spans(matches, verified))
    removed_lines = F.array_union(
        F.coalesce("lines", F.array()), F.coalesce("further_lines", F.array())
    )
    joined = hot_keys.look_up(salted_rows, verified.select("key", "lines"), "key")
    joined = hot_keys.look_up(
        joined, reverified.select("key", F.col("lines").alias("further_lines")), "key"
    )
    output_columns = {
        text_column: _remove_lines(text, F.col("removed")),
        "removed_lines": F.col("removed"),
    }
    return restore_columns(
        joined.withColumn("removed", F.sort_array(removed_lines)),
        docs,
        **output_columns
    )


def extract_chunks(text: Column, chunking: ChunkingConfig = ChunkingConfig()) -> Column:
    """Return the removable chunks of a text as structs of `hash`, `span` and `is_bridge`.

    A span holds its `first` and `last` line numbers, and an exclusive `end` that covers trailing blank lines.
    """

    def chunk_lines(lines: Column, nonblank_indices: Column) -> Column:
        def build_chunk(run: Column, is_bridge: Column) -> Column:
            start, stop = _unpack_span(run)
            end = F.coalesce(F.get(nonblank_indices, stop), F.size(lines))
            span = F.struct(
                nonblank_indices[start].alias("first"),
                nonblank_indices[stop - 1].alias("last"),
                end.alias("end"),
            )
            digest = _chunk_hash(_content(lines, span))
            return F.struct(
                digest.alias("hash"), span.alias("span"), is_bridge.alias("is_bridge")
            )

        def build_chunks(runs: Column) -> Column:
            chunks = F.transform(runs, lambda run: build_chunk(run, F.lit(False)))
            if chunking.passage_words is None:
                return chunks
            word_counts = F.transform(
                nonblank_indices, lambda i: F.regexp_count(lines[i], F.lit(r"\S+"))
            )
            extra_runs = F.array_except(
                bind(
                    word_counts,
                    lambda counts: _passage_spans(counts, chunking.passage_words),
                ),
                runs,
            )
            return F.concat(
                chunks,
                F.transform(
                    extra_runs, lambda run: build_chunk(run, _is_multiline(run))
                ),
            )

        hashes = F.transform(nonblank_indices, lambda i: F.xxhash64(lines[i]))
        chunk_runs = bind(
            _chunk_boundaries(hashes, chunking),
            lambda bounds: _map_intervals(bounds, _pack_span),
        )
        return F.when(
            F.size(nonblank_indices) > 0,
            bind(F.filter(chunk_runs, _is_multiline), build_chunks),
        ).otherwise(F.array())

    def find_nonblank(lines: Column) -> Column:
        return F.filter(indices(F.size(lines)), lambda i: lines[i].rlike(r"\S"))

    return bind(
        _split_lines(text),
        lambda lines: bind(
            find_nonblank(lines), lambda nonblank: chunk_lines(lines, nonblank)
        ),
    )


def _chunk_boundaries(hashes: Column, chunking: ChunkingConfig) -> Column:
    """Return the start index of each chunk, followed by the line count."""

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def rotate_hash(index: Column, lag: int) -> Column:
            value = F.coalesce(F.get(line_hashes, index - lag), F.lit(0))
            return F.shiftleft(value, lag).bitwiseOR(
                F.shiftrightunsigned(value, 64 - lag)
            )

        def hash_window(index: Column) -> Column:
            return reduce(
                lambda a, b: a.bitwiseXOR(b),
                [rotate_hash(index, lag) for lag in range(chunking.window)],
            )

        return F.transform(indices(F.size(line_hashes)), hash_window)

    def find_boundaries(rolling_hashes: Column) -> Column:
        count = F.size(rolling_hashes)
        radius = chunking.reach

        def follows_minimum(index: Column) -> Column:
            neighbours = [
                F.get(rolling_hashes, index - 1 + offset)
                for offset in range(-radius, radius + 1)
                if offset
            ]
            return index.between(radius + 1, count - radius - 1) & (
                F.get(rolling_hashes, index - 1) < F.least(*neighbours)
            )

        def subdivide(start: Column, stop: Column) -> Column:
            return F.sequence(
                start, F.greatest(start, stop - 2), F.lit(chunking.max_lines)
            )

        content_bounds = F.concat(
            F.array(F.lit(0)), F.filter(indices(count), follows_minimum), F.array(count)
        )
        return F.concat(
            F.flatten(
                bind(content_bounds, lambda bounds: _map_intervals(bounds, subdivide))
            ),
            F.array(count),
        )

    return bind(bind(hashes, compute_rolling_hashes), find_boundaries)


def _passage_spans(words: Column, passage_words: int) -> Column:
    """Return, for each line, the shortest runs starting and ending there that exceed `passage_words` words.

    Any longer run is the union of the minimal runs it contains. Every line has at least one word, which bounds
    the scan from each line.
    """

    def find_endpoint(index: Column, limit: Column) -> Column:
        def add_line(acc: Column, i: Column) -> Column:
            updated = F.struct((acc["words"] + words[i]).alias("words"), i.alias("at"))
            return F.when(acc["words"] > passage_words, acc).otherwise(updated)

        def finish(acc: Column) -> Column:
            return F.when(acc["words"] > passage_words, acc["at"])

        initial = F.struct(F.lit(0).alias("words"), index.alias("at"))
        return F.aggregate(F.sequence(index, limit), initial, add_line, finish)

    line_indices = indices(F.size(words))
    last = F.size(words) - 1
    forward_runs = F.transform(
        line_indices,
        lambda i: _pack_span(i, find_endpoint(i, F.least(i + passage_words, last)) + 1),
    )
    backward_runs = F.transform(
        line_indices,
        lambda i: _pack_span(
            find_endpoint(i, F.greatest(i - passage_words, F.lit(0))), i + 1
        ),
    )
    return F.array_compact(F.concat(forward_runs, backward_runs))


def _find_hash_matches(occurrences: DataFrame) -> DataFrame:
    """Return all occurrences of duplicate hashes, each with the key and span of the `earliest` occurrence."""
    location = F.struct("key", "span")

    def flag_span(span_column: str, is_copy: Column) -> Column:
        return (
            F.col(span_column)
            .withField("frequent", F.col("count") > _FREQUENT_CHUNK_THRESHOLD)
            .withField("is_copy", is_copy)
            .alias("span")
        )

    with staging(occurrences.sparkSession) as stage:
        occurrences = stage(occurrences)
        hash_counts = occurrences.groupBy("hash").agg(
            F.count("*").alias("count"), F.min(location).alias("earliest")
        )
        matches = look_up(
            occurrences, stage(hash_counts.filter(F.col("count") > 1)), "hash"
        )
        span = flag_span("span", location != F.col("earliest"))
        earliest = F.struct(
            "earliest.key", flag_span("earliest.span", F.lit(False))
        ).alias("earliest")
        return materialize(matches.select("key", "hash", "is_bridge", span, earliest))


def _candidate_spans(matches: DataFrame) -> DataFrame:
    """Return the spans to compare by content, per document: hash duplicates and their earliest occurrences."""
    duplicates = _drop_redundant_bridges(matches.filter("span.is_copy"))
    return _collect_spans_by_document(
        duplicates.select(F.inline(F.array(F.struct("key", "span"), "earliest")))
    )


def _collision_spans(matches: DataFrame, verified: DataFrame) -> DataFrame:
    """Return the spans to recheck after a hash collision. The result is almost always empty.

    If a hash duplicate turns out to have distinct content, a bridge may have been dropped incorrectly. Every span
    that shares a hash with such a document is then compared, so the result never depends on the hashes.
    """
    collision_keys = verified.filter(
        F.exists("originals", lambda span: span["is_copy"])
    ).select("key")
    hashes = matches.join(collision_keys, "key", "left_semi").select("hash").distinct()
    return _collect_spans_by_document(matches.join(hashes, "hash", "left_semi"))


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("key").agg(F.collect_set("span").alias("spans"))


def _drop_redundant_bridges(duplicates: DataFrame) -> DataFrame:
    """Drop bridges that are fully covered by a contiguous range of the document's other duplicate chunks."""
    span_window = Window.partitionBy("key").orderBy(
        "span.first", "is_bridge", "span.end"
    )
    chunk_end = F.when(~F.col("is_bridge"), F.col("span.end"))
    return (
        duplicates.withColumn(
            "reached",
            F.max(chunk_end).over(
                span_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "stretch",
            F.count_if(F.col("span.first") > F.coalesce("reached", F.lit(-1))).over(
                span_window
            ),
        )
        .withColumn(
            "stretch_end", F.max(chunk_end).over(Window.partitionBy("key", "stretch"))
        )
        .filter(
            ~F.col("is_bridge")
            | (F.col("span.end") > F.coalesce("stretch_end", F.lit(0)))
        )
    )


def _first_occurrences(contents: DataFrame) -> DataFrame:
    """Return, per document, the spans that are the first occurrence of their content in the corpus.

    A frequent chunk may appear in every partition, so a salted two-stage aggregation keeps its copies from all
    being shuffled to one task.
    """
    num_partitions = get_shuffle_partitions(contents.sparkSession)
    salt = F.col("salt")
    salt_bucket = F.pmod(F.hash("key"), F.lit(num_partitions)) % math.isqrt(
        num_partitions
    )
    return (
        contents.groupBy(
            F.xxhash64("content"),
            "content",
            F.when(F.col("span.frequent"), salt_bucket).alias("salt"),
        )
        .agg(F.min(F.struct("key", "span")).alias("first"))
        .groupBy(
            F.when(salt.isNotNull(), F.col("content")),
            F.when(salt.isNull(), F.col("first")),
        )
        .agg(F.min("first").alias("first"))
        .groupBy(F.col("first.key").alias("key"))
        .agg(F.collect_list("first.span").alias("originals"))
    )


def _repeated_lines(candidates_column: str, originals_column: str) -> Column:
    """Return the line numbers of candidate spans that are not the first occurrence of their content."""

    def pack_spans(spans_column: str) -> Column:
        return F.coalesce(
            F.transform(
                spans_column, lambda span: _pack_span(span["first"], span["end"])
            ),
            F.array(),
        )

    def to_line_numbers(run: Column) -> Column:
        first, end = _unpack_span(run)
        return F.sequence(first, end - 1)

    duplicate_runs = F.array_except(
        pack_spans(candidates_column), pack_spans(originals_column)
    )
    return F.flatten(F.transform(duplicate_runs, to_line_numbers))


def _pack_span(start: Column, stop: Column) -> Column:
    """Pack a run into one long, with its length in the high 32 bits and its start in the low 32 bits.

    Spark's `array_except` uses hashing for numbers but compares structs pairwise.
    """
    return stop.cast("long") * 2**32 - start.cast("long") * (2**32 - 1)


def _unpack_span(run: Column) -> tuple[Column, Column]:
    start = (run % 2**32).cast("int")
    return start, start + F.shiftright(run, 32).cast("int")


def _is_multiline(run: Column) -> Column:
    return F.shiftright(run, 32) > 1


def _map_intervals(
    bounds: Column, function: Callable[[Column, Column], Column]
) -> Column:
    return F.transform(
        indices(F.size(bounds) - 1), lambda i: function(bounds[i], bounds[i + 1])
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _content(lines: Column, span: Column) -> Column:
    return F.array_join(
        F.transform(F.sequence(span["first"], span["last"]), lambda i: lines[i]), "\n"
    )


def _chunk_hash(content: Column) -> Column:
    return F.xxhash64(content)


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(indices(F.size(lines)), removed_lines)
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(
        F.size(removed_lines) > 0, bind(_split_lines(text), join_remaining)
    ).otherwise(text)
