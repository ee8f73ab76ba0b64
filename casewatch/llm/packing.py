"""Pack token ids into fixed-length sequences, stored as files that a trainer can memory-map.

Only documents longer than a sequence are split, and no tokens are dropped. The chunks are hash-partitioned into pools
of bounded size, and each pool is packed with best-fit decreasing. A pool of a few thousand sequences needs barely more
padding than packing the whole dataset at once. Each pool writes two files to the output directory:

    pool-<n>.ids.npy        the token ids, as a right-padded matrix of shape (sequences, length)
    pool-<n>.segments.npz   `position_ids`, a matrix that restarts at 0 for every chunk and is 0 on padding, and
                            `cu_seqlens`, each row's cumulative chunk lengths from 0, delimited by `row_offsets`

The Parquet table `index` has one row per sequence. It is written last, so output without it is incomplete.
"""

import io
import math
import uuid
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import files
from casewatch.errors import BusinessError, IncompleteOutputError
from casewatch.llm.batches import flatten_bytes, to_list_array, lengths_to_offsets
from casewatch.llm.best_fit import best_fit_decreasing
from casewatch.llm.columns import bind, column, indices
from casewatch.llm.crowds import HotKeyGroups

_INDEX_SCHEMA = (
    "file string, row int, n_tokens int, ids_crc32 long, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Output format settings for sequence packing.

    length: number of token ids per sequence.
    id_bytes: bytes per token id (2 or 4), in both the input and the output matrices.
    end_id: optional token id appended to every document.
    pool_tokens: approximate number of tokens packed per task, which determines the file size.
    """

    length: int = 2_048
    id_bytes: int = 2
    end_id: int | None = None
    pad_id: int = 0
    pool_tokens: int = 2**24

    def __post_init__(self):
        if self.length < 1 or self.pool_tokens < 1 or self.id_bytes not in (2, 4):
            raise ValueError(
                "length and pool_tokens must be positive, and id_bytes 2 or 4"
            )


def write_packed(
    encoded_df: DataFrame,
    output_dir: files.Location,
    config: PackingConfig = PackingConfig(),
    *,
    most_tokens: int | None = None,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Pack binary token ids from `bpe.encode` into a new directory, which must also be accessible to PyArrow.

    Returns the index: each sequence's `file`, `row`, `n_tokens`, `ids_crc32` (excluding padding) and `cu_seqlens`,
    plus the `doc_ids` and `doc_offsets` of its chunks. `most_tokens` is any upper bound on the total token count;
    passing it avoids an extra scan of `encoded_df`.

    Null and empty documents produce only `end_id`, or are skipped if it is unset. Null document ids are preserved,
    and duplicate rows are all packed. The files are independent of input row order, unless a row has so many
    duplicates that they are salted across all pools. Empty input produces an empty index. Other columns are ignored.
    """
    spark = encoded_df.sparkSession
    output_dir = files.child(output_dir)
    if files.list_names(spark, output_dir):
        raise BusinessError(f"{output_dir} is not empty")
    end_token = (
        b""
        if config.end_id is None
        else config.end_id.to_bytes(config.id_bytes, "little")
    )
    ids = F.concat(F.coalesce(column(ids_column), F.lit(b"")), F.lit(end_token))
    if most_tokens is None:
        most_tokens = (
            encoded_df.agg(F.sum(F.octet_length(ids))).first()[0] or 0
        ) // config.id_bytes
    num_pools = max(1, math.ceil(most_tokens / config.pool_tokens))
    chunk_bytes = config.length * config.id_bytes

    def split_into_chunks(doc_tokens: Column) -> Column:
        def get_chunk(chunk_index: Column) -> Column:
            chunk = F.substring(doc_tokens, chunk_index * chunk_bytes + 1, chunk_bytes)
            return F.struct(
                (chunk_index.cast("long") * config.length).alias("doc_offset"),
                chunk.alias("ids"),
            )

        return F.transform(
            indices(F.ceil(F.octet_length(doc_tokens) / chunk_bytes).cast("int")),
            get_chunk,
        )

    output_uri = files.qualified_uri(spark, output_dir)
    tokens_df = encoded_df.select(column(id_column).cast("long"), ids).toDF(
        "doc_id", "whole"
    )
    index_df = (
        HotKeyGroups(encoded_df, id_column, tokens_df, F.xxhash64("doc_id", "whole"))
        .dealt(num_pools)
        .select("doc_id", "part", F.inline(bind(F.col("whole"), split_into_chunks)))
        .withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "doc_offset", "ids"), F.lit(num_pools))
        )
        .withColumn("pool", ((F.col("pool") + F.col("part")) % num_pools).cast("int"))
        .drop("part")
        .repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(
            lambda chunks: _pack_pool(chunks, output_uri, config), _INDEX_SCHEMA
        )
    )
    files.writer_with_success_marker(index_df).parquet(files.child(output_dir, "index"))
    return read_index(spark, output_dir)


def read_index(spark: SparkSession, packed_dir: files.Location) -> DataFrame:
    index_path = files.child(packed_dir, "index")
    if not files.is_complete(spark, index_path):
        raise IncompleteOutputError(f"{packed_dir} holds no finished packing")
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_path)


def read_pieces(spark: SparkSession, packed_dir: files.Location) -> DataFrame:
    """Read packed chunks as `doc_id`, `doc_offset` and `token_ids`. Concatenate by offset to rebuild a document."""
    packed_uri = files.qualified_uri(spark, packed_dir)

    def unpack_file(index: pa.Table) -> pa.Table:
        fs, path = FileSystem.from_uri(f"{packed_uri}/{index['file'][0].as_py()}")
        with fs.open_input_stream(path) as stream:
            matrix = np.load(io.BytesIO(stream.read()))[index["row"].to_numpy()]
        token_mask = np.arange(matrix.shape[1]) < index["n_tokens"].to_numpy()[:, None]
        cu_seqlens, doc_ids, doc_offsets = (
            index[name].combine_chunks().flatten() for name in index.column_names[-3:]
        )
        lengths = np.diff(cu_seqlens.to_numpy())
        token_ids = to_list_array(
            matrix[token_mask].astype(np.int32),
            lengths_to_offsets(lengths[lengths > 0]),
        )
        return pa.table(
            {"doc_id": doc_ids, "doc_offset": doc_offsets, "token_ids": token_ids}
        )

    by_file = read_index(spark, packed_dir).groupBy("file")
    return by_file.applyInArrow(
        unpack_file, "doc_id long, doc_offset long, token_ids array<int>"
    )


def _pack_pool(chunks: pa.Table, output_uri: str, config: PackingConfig) -> pa.Table:
    """Write one pool's files and return its index rows."""
    name = f"pool-{chunks['pool'][0].as_py():06d}"
    chunks = chunks.sort_by(
        [(key, "ascending") for key in ("doc_id", "doc_offset", "ids")]
    )
    data, byte_offsets = flatten_bytes(chunks["ids"].combine_chunks())
    ids = data.view(f"<u{config.id_bytes}")
    starts = byte_offsets // config.id_bytes
    sizes = np.diff(starts)
    rows, columns = best_fit_decreasing(sizes, config.length)

    position_range = np.arange(
        config.length, dtype="<u2" if config.length <= 2**16 else "<u4"
    )
    matrix = np.full((rows.max() + 1, config.length), config.pad_id, ids.dtype)
    position_ids = np.zeros(matrix.shape, position_range.dtype)
    for row, col, start, size in zip(
        *(values.tolist() for values in (rows, columns, starts, sizes))
    ):
        matrix[row, col : col + size] = ids[start : start + size]
        position_ids[row, col : col + size] = position_range[:size]

    order = np.lexsort((columns, rows))
    chunk_offsets = lengths_to_offsets(np.bincount(rows))
    cu_seqlens = np.insert((columns + sizes)[order], chunk_offsets[:-1], 0).astype(
        np.int32
    )
    row_offsets = chunk_offsets + np.arange(len(chunk_offsets))
    token_counts = cu_seqlens[row_offsets[1:] - 1]

    segments = {
        "position_ids": position_ids,
        "cu_seqlens": cu_seqlens,
        "row_offsets": row_offsets,
    }
    _write_atomically(output_uri, f"{name}.ids.npy", lambda file: np.save(file, matrix))
    _write_atomically(
        output_uri,
        f"{name}.segments.npz",
        lambda file: np.savez_compressed(file, **segments),
    )
    return pa.table(
        {
            "file": pa.repeat(f"{name}.ids.npy", len(matrix)),
            "row": np.arange(len(matrix), dtype=np.int32),
            "n_tokens": token_counts,
            "ids_crc32": pa.array(
                [zlib.crc32(row[:count]) for row, count in zip(matrix, token_counts)],
                pa.int64(),
            ),
            "cu_seqlens": to_list_array(cu_seqlens, row_offsets),
            "doc_ids": to_list_array(
                chunks["doc_id"].combine_chunks().take(order), chunk_offsets
            ),
            "doc_offsets": to_list_array(
                chunks["doc_offset"].combine_chunks().take(order), chunk_offsets
            ),
        }
    )


def _write_atomically(
    output_uri: str, filename: str, write_fn: Callable[[io.BytesIO], None]
) -> None:
    """Write to a temporary file and rename it, so a failed task leaves no partial output. Retries are idempotent."""
    buffer = io.BytesIO()
    write_fn(buffer)
    fs, output_dir = FileSystem.from_uri(output_uri)
    fs.create_dir(output_dir)
    temp_path = f"{output_dir}/_{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(buffer.getbuffer())
    fs.move(temp_path, f"{output_dir}/{filename}")
