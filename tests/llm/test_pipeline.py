from collections import Counter

import pytest
import tokenizers

import corpus_pipeline
from casewatch.llm.queries import WORD_TOKENIZER
from casewatch.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import create_documents_df, generate_lines, generate_text


def read_stage_output(spark, output_dir, stage_number):
    (stage_dir,) = output_dir.glob(f"{stage_number}-*")
    return spark.read.parquet(str(stage_dir))


def test_pipeline_applies_all_stages_and_resumes_after_partial_run(
    spark, tmp_path, monkeypatch
):
    passage = "\n".join(generate_lines(99, 30))
    clean_rows = [
        (n, "\n".join(generate_lines(n, 6)), "en", "ab"[n % 2]) for n in range(20)
    ] + [(20, generate_text(1, 90, "de"), "de", "a")]
    dirty_rows = [
        (30, "Это совсем другой язык, для которого нет меток.", None, "a"),
        (31, "404 500", "en", "a"),
        (40, f"{generate_text(40, 9)}\n{passage}", "en", "a"),
        (41, f"{generate_text(41, 9)}\n{passage}", "en", "b"),
        (42, clean_rows[0][1], "en", "b"),
        (50, clean_rows[1][1].upper().replace(" ", "  "), "en", "b"),
    ]
    docs = create_documents_df(spark, clean_rows + dirty_rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    output_dir = tmp_path / "out"
    stages = corpus_pipeline.STAGES

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2])
    corpus_pipeline.run(spark, str(tmp_path), output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in stages[:2]] + stages[2:]
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path), output_dir).collect()

    stage_outputs = [
        read_stage_output(spark, output_dir, stage_number)
        for stage_number in range(1, 5)
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    lang_filtered, line_deduped, near_deduped, mixed = (
        df.collect() for df in stage_outputs
    )
    assert sorted(row.doc_id for row in lang_filtered) == [*range(21), 40, 41, 42, 50]
    assert sorted(row.doc_id for row in line_deduped) == [*range(21), 40, 41, 50]
    assert sorted(row[:4] for row in near_deduped)[:-1] == [*clean_rows, dirty_rows[2]]
    assert (
        max(near_deduped).doc_id == 41 and max(near_deduped).n_chars < len(passage) / 3
    )
    assert all(row.n_chars == len(row.text) for row in mixed)

    words_by_source = Counter(row.source for row in mixed for _ in row.text.split())
    total_words = sum(len(row.text.split()) for row in near_deduped)
    assert words_by_source == pytest.approx(
        {"a": total_words * 5 / 7, "b": total_words * 2 / 7}, abs=0.5
    )
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER)
    )
    expected = sorted(
        (row.doc_id, reference_tokenizer.encode(row.text).ids) for row in mixed
    )
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents, name, stage
):
    result = stage(spark, odd_documents, "")
    assert 10 in {row.doc_id for row in result.collect()}
    assert name == "bpe_encoding" or result.dtypes == odd_documents.dtypes[:5]
    assert stage(spark, no_documents, "").collect() == []


def test_language_filter_without_labels_keeps_all_documents_containing_letters(spark):
    docs = create_documents_df(spark, [(1, generate_text(1), None), (2, "42", None)])
    assert [
        row.doc_id
        for row in corpus_pipeline.filter_languages(spark, docs, "").collect()
    ] == [1]
