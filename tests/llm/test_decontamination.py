"""Test detection of injected benchmark contamination, and alignment against a Smith-Waterman reference."""

import random

import numpy as np
import pytest

from reviewmill.llm.alignment import align
from reviewmill.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.rows import make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
COMMON_PREFIX = "which of the following is true"
BENCHMARK_ITEMS = [
    *(f"{COMMON_PREFIX} {generate_text(seed, 34)}" for seed in range(30)),
    generate_text(30, 900),
    "just four short words",
]


def wrap_in_random_text(passage: str, seed: int) -> str:
    return f"{generate_text(100 + seed, 250)} {passage} {generate_text(200 + seed, 40)}"


def edited(item: str, interval: int, replacement: str) -> str:
    return " ".join(
        replacement.format(word) if i % interval == 1 else word
        for i, word in enumerate(item.split())
    )


CONTAMINATED_PASSAGES = [
    (0, BENCHMARK_ITEMS[0]),
    (1, "!! ".join(BENCHMARK_ITEMS[1].upper().split())),
    (2, edited(BENCHMARK_ITEMS[2], 4, "other")),
    (3, edited(BENCHMARK_ITEMS[3], 5, "")),
    (4, edited(BENCHMARK_ITEMS[4], 4, "{} extra")),
    (30, " ".join(BENCHMARK_ITEMS[30].split()[400:460])),
    (31, BENCHMARK_ITEMS[31]),
    *[(5, BENCHMARK_ITEMS[5])] * 60,
]
CLEAN_PASSAGES = [
    *[COMMON_PREFIX] * 40,
    " ".join(BENCHMARK_ITEMS[6].split()[10:22]),
    " ".join(BENCHMARK_ITEMS[7].split()[::-1]),
    "four short words",
]
ROWS = [
    *(
        (doc_id, wrap_in_random_text(passage, doc_id))
        for doc_id, (_, passage) in enumerate(CONTAMINATED_PASSAGES)
    ),
    *(
        (doc_id, wrap_in_random_text(passage, doc_id))
        for doc_id, passage in enumerate(CLEAN_PASSAGES, 300)
    ),
    *make_edge_case_rows(),
]


@pytest.fixture
def benchmark(spark):
    return make_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            *enumerate(BENCHMARK_ITEMS),
            (0, BENCHMARK_ITEMS[0]),
            (90, None),
            (91, ""),
            (None, "two words"),
        ],
    )


def test_flags_only_full_edited_and_partial_copies(spark, benchmark):
    results = find_contamination(documents(spark, ROWS), benchmark).collect()
    contaminated_rows = [
        (doc_id, True, item_id)
        for doc_id, (item_id, _) in enumerate(CONTAMINATED_PASSAGES)
    ]
    assert_same_rows(
        [row[:3] for row in results],
        [
            *contaminated_rows,
            *((row[0], False, None) for row in ROWS[len(CONTAMINATED_PASSAGES) :]),
        ],
    )
    matches = {row.doc_id: row.matches for row in results}
    assert (matches[0], matches[1], matches[5]) == (
        [(0, 1.0, 250, 290)],
        [(1, 1.0, 250, 290)],
        [(30, 0.6, 250, 310)],
    )


def test_detects_contamination_with_long_text_duplicate_rows_and_null_id(
    spark, benchmark
):
    two_item_row = (
        1,
        f"{BENCHMARK_ITEMS[9]} {generate_text(77, 30_000)} {BENCHMARK_ITEMS[8]}",
    )
    result_df = find_contamination(
        documents(
            spark,
            [two_item_row, two_item_row, (None, BENCHMARK_ITEMS[0]), (1, "clean")],
        ),
        benchmark,
    )
    expected = [(1, [8, 9]), (1, [8, 9]), (None, [0]), (1, [])]
    assert_same_rows(result_df.select("doc_id", "matches.item_id"), expected)


@pytest.mark.parametrize(
    "verbatim",
    [[], [(5000, BENCHMARK_ITEMS[10])]],
    ids=["alone", "beside_a_verbatim_copy"],
)
def test_detects_edited_copy_regardless_of_document_frequency(
    spark, benchmark, verbatim
):
    edited_copy = edited(BENCHMARK_ITEMS[10], 5, "other")
    unrelated_trigram = " ".join(BENCHMARK_ITEMS[11].split()[20:23])
    rows = [
        (
            doc_id,
            (
                f"{generate_text(1000 + doc_id, 10)} {edited_copy}"
                if doc_id % 2
                else edited_copy
            ),
        )
        for doc_id in range(2000)
    ]
    rows += [(2000, f"{unrelated_trigram} {edited_copy}"), *verbatim]
    results = (
        find_contamination(documents(spark, rows), benchmark)
        .filter("contaminated")
        .collect()
    )
    assert len(results) == len(rows)
    assert {(row.item_id, row.similarity) for row in results if row.doc_id <= 2000} == {
        (10, 0.7)
    }


def test_identical_passages_report_per_document_offsets(spark, benchmark):
    text = wrap_in_random_text(BENCHMARK_ITEMS[12], 1)
    result_df = find_contamination(
        documents(spark, [(1, text), (2, f"{generate_text(78, 256)} {text}")]),
        benchmark,
    )
    assert {row.doc_id: row.matches for row in result_df.collect()} == {
        1: [(12, 1.0, 250, 290)],
        2: [(12, 1.0, 506, 546)],
    }


def test_13_gram_overlap_flags_document_regardless_of_item_length(spark, benchmark):
    excerpts = [(6, 13), (30, 13), (30, 49), (30, 12)]
    texts = [
        wrap_in_random_text(
            " ".join(BENCHMARK_ITEMS[item_id].split()[10 : 10 + num_words]), num_words
        )
        for item_id, num_words in excerpts
    ]
    results = (
        find_contamination(documents(spark, list(enumerate(texts))), benchmark)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:4] for row in results] == [
        (True, 6, 0.325),
        (True, 30, 0.13),
        (True, 30, 0.49),
        (False, None, 0.0),
    ]


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    docs_df = documents(spark, ROWS)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark),
        documents(spark, ROWS[len(CONTAMINATED_PASSAGES) :]),
    )


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    result_df = find_contamination(
        documents(spark, ROWS[:1]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert result_df.collect() == [(0, False, None, 0.0, [])]


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i][j] + (2 if item_token == passage_token else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


def test_alignment_matches_smith_waterman_reference():
    rng = random.Random(3)
    for _ in range(300):
        item, passage = (
            rng.choices(range(4), k=rng.randrange(1, limit)) for limit in (15, 30)
        )
        score, start, end = align(np.array(item), np.array(passage)) or (0, 0, 0)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )
