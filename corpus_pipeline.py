"""From raw documents to token ids: language filter, line dedup, near-dedup, source mix and encoding.

Each stage takes a SparkSession, the previous stage's output, and the directory of the source tables.
All but the last return the `documents` columns, recomputing `n_chars` where the text changed; any
other column is dropped regardless of name. Texts of any length are processed in full. Empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import files
from casewatch.llm import bpe, mixing
from casewatch.llm.language import filter_by_language
from casewatch.llm.language_model import UNDETERMINED, fit_language_model
from casewatch.llm.line_dedup import remove_repeated_chunks
from casewatch.llm.queries import SOURCE_WEIGHTS, WORD_TOKENIZER
from casewatch.llm.simhash import drop_near_duplicates
from casewatch.llm.tables import (
    repartition_small_file,
    read_table,
    resolve_tokenizer_path,
)
from casewatch.session import build_session, resolve_output_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_small_file(docs).select(*DOCUMENT_COLUMNS)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or are not confidently classified as a language labeled in the corpus.

    Null and empty texts are dropped. A null `lang` means unlabeled; if no document is labeled, all with letters are
    kept. A non-null `source` is used as the host. IDs are ignored, and duplicate rows are kept or dropped together.
    """
    docs = _prepare_documents(docs)
    model = fit_language_model(docs)
    return filter_by_language(
        docs, model, model.languages[1:] or [UNDETERMINED], host="source"
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus, and drop documents left blank as a result.

    Null and empty input texts are kept. Documents are ordered by ID, nulls last, and rows with the same ID and text
    get the same result.
    """
    is_unchanged = F.size("removed_lines") == 0
    return (
        remove_repeated_chunks(_prepare_documents(docs))
        .filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each cluster connected by a SimHash Hamming distance of at most 2.

    Texts without words, including nulls, form one cluster. Null IDs sort last, and one copy of duplicate rows is kept.
    """
    return drop_near_duplicates(
        _prepare_documents(docs), shingle_words=3, max_distance=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 5, 2, 1. A document appears once per epoch (up to three) and keeps its ID.

    The null source sorts last. Texts without words are dropped. Null or duplicate IDs get no special handling.
    """
    mixed = mixing.mix_sources(
        _prepare_documents(docs), mixing.round_robin_weights(SOURCE_WEIGHTS)
    )
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `token_ids`, `n_tokens` and the SHA-256 digest of the decoded text.

    All rows are kept, including duplicates and rows with nulls. Null and empty texts produce no tokens.
    """
    encoded = bpe.encode(
        _prepare_documents(docs),
        bpe.Tokenizer(resolve_tokenizer_path(WORD_TOKENIZER)),
        round_trip=True,
    )
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", digest)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, output: files.Location | None = None
) -> DataFrame:
    """Run all stages on `documents`. Each stage writes Parquet under `output` for the next to read.

    `output` defaults to a new directory under the session's shared directory. Pass the output of an interrupted
    run over the same documents to resume after its last completed stage.
    """
    output, docs = resolve_output_dir(spark, output), read_table(
        spark, sf_dir, "documents"
    )
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        label = f"{stage_number}-{name}"
        attempt_dirs = [
            files.child(output, entry)
            for entry in files.list_names(spark, output)
            if entry.startswith(f"{label}-")
        ]
        completed_dir = next(
            (path for path in attempt_dirs if files.is_complete(spark, path)), None
        )
        docs = spark.read.parquet(
            completed_dir
            or files.TempFolderManager(spark, output).write(
                stage(spark, docs, sf_dir), label
            )
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages; give it again to resume"
    )
    options = parser.parse_args()
    run(build_session(), options.source, options.output)
