"""Queries that run each operator on its full table with production settings, given a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import files
from casewatch.llm import bpe, mixing, packing, quality
from casewatch.llm.columns import hex64, text_or_empty
from casewatch.llm.language import identify_languages, identify_page_languages
from casewatch.llm.language_model import fit_language_model
from casewatch.llm.line_dedup import remove_repeated_chunks
from casewatch.llm.neighbours import nearest_neighbours
from casewatch.llm.sharding import assign_shards
from casewatch.llm.simhash import near_duplicate_groups
from casewatch.llm.tables import (
    repartition_small_file,
    read_table,
    resolve_tokenizer_path,
)
from casewatch.operators.fold import union_by_name
from casewatch.session import resolve_output_dir

WORD_TOKENIZER = "word_bpe_49k.json"
# Packed training data needs a tokenizer that preserves case and whitespace.
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
QUALITY_FOLDS = 5
NUM_SHARDS = 24
SHARD_ROW_OVERHEAD = 8
QUERY_ID_STRIDE = 20
NUM_NEIGHBOURS = 20


def _read_documents(spark: SparkSession, data_dir: files.Location) -> DataFrame:
    return repartition_small_file(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession,
    data_dir: files.Location,
    tokenizer_dir: files.Location | None = None,
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer(resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return bpe.encode(
        _read_documents(spark, data_dir), tokenizer, id_bytes=4, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: files.Location) -> DataFrame:
    """Remove chunks seen earlier in the corpus, returning each document's deduplicated text and removed lines."""
    deduplicated_df = remove_repeated_chunks(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.withColumn("n_removed_lines", F.size("removed_lines"))


def embedding_neighbours(spark: SparkSession, data_dir: files.Location) -> DataFrame:
    """Return the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0),
        vectors_df,
        NUM_NEIGHBOURS,
    )


def quality_scores(spark: SparkSession, data_dir: files.Location) -> DataFrame:
    """Return each document's quality score. Labels for 20% of the documents are held out for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % QUALITY_FOLDS == 0
    docs_df = _read_documents(spark, data_dir)
    model = quality.fit_quality_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    scored_df = quality.score_quality(docs_df, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: files.Location) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with round-robin source weights 5, 2, 1."""
    plan_df = mixing.plan_mix(
        _read_documents(spark, data_dir), mixing.round_robin_weights(SOURCE_WEIGHTS)
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(
    spark: SparkSession,
    data_dir: files.Location,
    output_dir: files.Location | None = None,
    tokenizer_dir: files.Location | None = None,
) -> DataFrame:
    """Write all documents as training sequences of 2,048 token ids and return the sequence index."""
    docs_df = _read_documents(spark, data_dir)
    tokenizer = bpe.Tokenizer(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    end_id = tokenizer.special_ids[END_OF_TEXT]
    config = packing.PackingConfig(end_id=end_id, pad_id=end_id)
    # Each token covers at least one byte, so the byte count gives an upper bound on the token count.
    max_tokens = (
        docs_df.agg(F.sum(F.octet_length(text_or_empty("text")) + 1)).first()[0] or 0
    )
    encoded_df = bpe.encode(docs_df, tokenizer, id_bytes=config.id_bytes)
    return packing.write_packed(
        encoded_df,
        resolve_output_dir(spark, output_dir),
        config,
        most_tokens=max_tokens,
    )


def corpus_languages(spark: SparkSession, data_dir: files.Location) -> DataFrame:
    """Identify the language of each web page and document, using a text model trained on the labelled documents.

    Each row has either a `page_id` or a `doc_id`. Documents have no markup or URL, and use their source as the host.
    """
    docs_df = _read_documents(spark, data_dir)
    pages_df = repartition_small_file(read_table(spark, data_dir, "pages"))
    model = fit_language_model(docs_df)
    result_columns = ("language", "confidence", "text_language")
    page_languages_df = identify_page_languages(pages_df, model).select(
        "page_id", *result_columns
    )
    doc_languages_df = identify_languages(docs_df, model, host="source").select(
        "doc_id", *result_columns
    )
    return union_by_name(doc_languages_df, page_languages_df).select(
        "doc_id", "page_id", *result_columns
    )


def shard_assignment(spark: SparkSession, data_dir: files.Location) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle over 24 shards, with its size and checksum.

    The balancing strategy (`law`) is `rows`: shard row counts differ by at most one. This strategy reassigns
    rows from scratch when the shard count grows, so `grown_shard` is null.
    """
    text = text_or_empty("text")
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        (F.octet_length(text).cast("long") + SHARD_ROW_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs_df, NUM_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def simhash_groups(spark: SparkSession, data_dir: files.Location) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups_df = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn("fingerprint", hex64(F.col("fingerprint")))
