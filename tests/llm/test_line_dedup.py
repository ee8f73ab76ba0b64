import random
from collections import Counter
from itertools import accumulate, combinations

import xxhash
from pyspark.sql import functions as F

from casewatch.llm import line_dedup
from casewatch.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from tests.llm.corpus import (
    assert_columns_pass_through,
    create_documents_df,
    generate_lines,
    make_edge_case_rows,
    generate_text,
)


def run_line_dedup(spark, texts, config=ChunkingConfig()):
    result = remove_repeated_chunks(
        create_documents_df(spark, enumerate(texts)), config
    )
    return [row.text for row in sorted(result.collect())]


def brute_force_dedup(texts):
    """Deduplicate the default chunks and all line spans over 50 words, one document and span at a time."""
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        nonblank = [line_no for line_no, line in enumerate(lines) if line.strip()]
        hashes = [0] + [
            xxhash.xxh64_intdigest(lines[line_no].encode(), 42) for line_no in nonblank
        ]
        rolling = [
            (curr ^ (prev << 1 | prev >> 63) ^ 2**63) % 2**64
            for prev, curr in zip(hashes, hashes[1:])
        ]
        boundaries = [
            0,
            *[
                i
                for i in range(2, len(nonblank) - 1)
                if rolling[i - 1] < min(rolling[i - 2], rolling[i])
            ],
        ]
        boundaries = [
            i
            for a, b in zip(boundaries, [*boundaries[1:], len(nonblank)])
            for i in range(a, max(a + 1, b - 1), 16)
        ]
        spans = [
            (a, b)
            for a, b in zip(boundaries, [*boundaries[1:], len(nonblank)])
            if b - a > 1
        ]
        word_offsets = [
            0,
            *accumulate(len(lines[line_no].split()) for line_no in nonblank),
        ]
        spans += [
            (a, b)
            for a, b in combinations(range(len(word_offsets)), 2)
            if word_offsets[b] - word_offsets[a] > 50
        ]
        removed = set()
        for a, b in sorted(set(spans)):
            content = tuple(lines[nonblank[a] : nonblank[b - 1] + 1])
            if content in seen:
                removed.update(range(nonblank[a], [*nonblank, len(lines)][b]))
            seen.add(content)
        results.append(
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            )
        )
    return results


def generate_overlapping_texts(count):
    rng = random.Random(0)
    blocks = [generate_lines(seed, rng.randint(1, 12)) for seed in range(15)] + [
        [""],
        [" ", ""],
        [generate_text(7, 70)],
        ["="] * 40,
    ]
    return [
        "\n".join(sum(rng.choices(blocks, k=rng.randint(1, 5)), []))
        for _ in range(count)
    ]


def test_matches_brute_force_and_loses_no_content(spark, as_if_large):
    texts = generate_overlapping_texts(60)
    actual = run_line_dedup(spark, texts)
    assert actual == brute_force_dedup(texts) != texts
    assert set("\n".join(actual).split()) == set("\n".join(texts).split())


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_chunk_hash", lambda content: F.length(content) % 2
    )
    assert run_line_dedup(spark, generate_overlapping_texts(20)) == brute_force_dedup(
        generate_overlapping_texts(20)
    )


def test_removes_duplicate_passage_over_fifty_words_and_keeps_surrounding_lines(spark):
    texts, expected = [], []
    for num_lines, words_per_line in [
        (2, 26),
        (3, 17),
        (3, 45),
        (5, 11),
        (8, 8),
        (30, 8),
        (17, 3),
    ]:
        for copy_index in range(4):
            before = generate_lines(500 + len(texts), copy_index + 1)
            after = generate_lines(600 + len(texts), 3 - copy_index)
            texts.append(
                "\n".join(
                    [
                        *before,
                        *generate_lines(
                            num_lines * 100 + words_per_line, num_lines, words_per_line
                        ),
                        *after,
                    ]
                )
            )
            expected.append("\n".join([*before, *after]) if copy_index else texts[-1])
    assert run_line_dedup(spark, texts) == expected


def test_duplicate_document_bytes_are_compared_once(spark):
    text = F.lit("\n".join(f"line {i}" for i in range(500)))
    occurrences = spark.range(2).select(
        F.col("id").alias("key"), F.inline(line_dedup.extract_chunks(text))
    )
    candidates = line_dedup._candidate_spans(
        line_dedup._find_hash_matches(occurrences)
    ).collect()
    assert [sum(span.end - span.first for span in row.spans) for row in candidates] == [
        500,
        500,
    ]


def test_detects_duplicate_passage_at_any_offset_and_keeps_first_occurrence(spark):
    passage = generate_lines(99, 40)
    texts = [
        "\n".join(
            [*generate_lines(offset, offset), *passage, *generate_lines(50 + offset, 3)]
        )
        for offset in range(1, 9)
    ]
    first, *others = run_line_dedup(spark, texts)
    assert first == texts[0]
    for before, after in zip(texts[1:], others):
        removed = set(before.split("\n")) - set(after.split("\n"))
        assert set(passage[6:-6]) <= removed <= set(passage)


def test_removes_single_duplicate_line_only_above_word_threshold(spark):
    short = generate_text(1, 50)
    long = generate_text(2, 51)
    texts = [
        f"{generate_text(10 + i, 5)}\n{short}\n{generate_text(20 + i, 5)}\n{long}"
        for i in range(2)
    ]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        texts[1].removesuffix(f"\n{long}"),
    ]
    assert run_line_dedup(spark, texts, ChunkingConfig(passage_words=None)) == texts


def test_removes_all_lines_of_very_long_duplicate(spark):
    text = "\n".join(f"line {i}" for i in range(200_000))
    assert run_line_dedup(spark, [text, text]) == [text, ""]


def test_edge_case_rows_without_duplicate_chunks_are_unchanged(
    odd_documents, no_documents
):
    rows = assert_columns_pass_through(
        remove_repeated_chunks(odd_documents), "removed_lines"
    )
    assert Counter(row[:4] for row in rows) == Counter(make_edge_case_rows())
    assert all(row.removed_lines == [] for row in rows)
    assert remove_repeated_chunks(no_documents).collect() == []


def test_null_ids_sort_last_and_documents_are_shuffled_once(spark, as_if_large):
    text = "\n".join(generate_lines(1, 5))
    result = remove_repeated_chunks(
        create_documents_df(spark, [(None, text), (7, text), (9, text)])
    )
    actual = {row.doc_id: (row.text, row.removed_lines) for row in result.collect()}
    assert actual == {
        7: (text, []),
        9: ("", [0, 1, 2, 3, 4]),
        None: ("", [0, 1, 2, 3, 4]),
    }
    assert (
        "ReusedExchange [_0" in result._jdf.queryExecution().executedPlan().toString()
    )
