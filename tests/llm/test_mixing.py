"""Tests for curriculum mixing against hand-computed targets and positions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewmill.llm.mixing import plan_mix
from reviewmill.llm.queries import mix_by_curriculum
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, words_of
from tests.rows import make_df

SCHEMA = "doc_id bigint, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def make_corpus_df(spark, **doc_counts_by_source: int):
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return documents(
        spark,
        [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )


def collect_usage_by_source(usage_df) -> list:
    return (
        usage_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken"))
        .collect()
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # With a 1,000-word budget, a hits its cap immediately and b only after receiving its share of a's excess.
    usage_df = mix_by_curriculum(make_corpus_df(spark, a=1, b=7, c=46, d=46))
    expected = [
        ("a", 10, 30.0, 30),
        ("b", 70, 210.0, 210),
        ("c", 460, 760 / 6, 127),
        ("d", 460, 3800 / 6, 633),
    ]
    assert_same_rows(collect_usage_by_source(usage_df), expected)


def test_mix_handles_edge_cases_and_is_independent_of_partitioning(spark, many_tasks):
    rows = [
        (*row, [None, "b", "B"][i % 3]) for i, row in enumerate(make_edge_case_rows())
    ]
    usage = mix_by_curriculum(documents(spark, rows, SCHEMA)).collect()
    assert_same_rows(
        [row[:2] for row in usage],
        [(doc_id, len(words_of(text))) for doc_id, text, _ in rows],
    )
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
    assert sum(row.taken for row in usage) == sum(row.size for row in usage)
    assert_same_rows(
        mix_by_curriculum(documents(spark, rows[::-1], SCHEMA).repartition(5)), usage
    )


def test_positions_follow_integrated_schedules(spark, many_tasks):
    schedules_df = make_df(
        spark,
        SCHEDULE_SCHEMA,
        [("rising", [0.0, 2.0]), ("level", [1.0]), ("early", [4.0, 0.0, None])],
    )
    draws_df = plan_mix(
        make_corpus_df(spark, rising=100, level=100, early=100), schedules_df
    ).draws
    rows = draws_df.orderBy("first_word").collect()
    for position, expected_counts in {
        0.2: (4, 20, 64),
        0.5: (25, 50, 100),
        0.9: (81, 90, 100),
    }.items():
        counts = Counter(row.source for row in rows if row.position <= position)
        assert (counts["rising"], counts["level"], counts["early"]) == expected_counts
    assert [row.first_word for row in rows] == list(range(0, 3000, 10))
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert len(draws_df.inputFiles()) > 3


def test_skips_unweighted_sources_and_upsamples_evenly(spark):
    schedules_df = make_df(
        spark,
        SCHEDULE_SCHEMA,
        [("a", [1.0]), ("zero", [0.0]), ("none", None), ("absent", [1.0])],
    )
    usage_df = plan_mix(
        make_corpus_df(spark, a=4, zero=2, none=2, unlisted=2), schedules_df
    ).usage()
    assert sorted(row.taken for row in usage_df.collect()) == [0] * 6 + [20, 20, 30, 30]


def test_training_texts_are_ordered_and_contain_only_sampled_words(
    spark, as_if_large, many_tasks
):
    rows = [
        (*row, [None, "b"][i % 2]) for i, row in enumerate(make_edge_case_rows())
    ] + [(7, "said again", "b")] * 30
    schedules_df = make_df(spark, SCHEDULE_SCHEMA, [(None, [1.0, 3.0]), ("b", [1.0])])
    mix = plan_mix(documents(spark, rows, SCHEMA), schedules_df)
    training_rows = mix.training_texts().collect()
    word_offset = 0
    assert_same_rows([row[:-1] for row in training_rows], mix.draws.drop("row_no"))
    for row in training_rows:
        assert (row.first_word, row.words) == (word_offset, len(words_of(row.text)))
        assert any(
            (text or "").startswith(row.text)
            for doc_id, text, _ in rows
            if doc_id == row.doc_id
        )
        word_offset += row.words
    assert word_offset == sum(len(words_of(text)) for _, text, _ in rows)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([(None, " a\nb\tc d ", "s")], [" a\nb\tc d ", " a\nb"]), ([], [])],
)
def test_truncates_last_sample_at_word_boundary_and_preserves_whitespace(
    spark, rows, expected
):
    mix = plan_mix(
        documents(spark, rows, SCHEMA),
        make_df(spark, SCHEDULE_SCHEMA, [("s", [1.0])]),
        budget_share=1.5,
    )
    assert [row.text for row in mix.training_texts().collect()] == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "a")]], ids=["no_documents", "no_words"]
)
def test_empty_corpus_has_zero_usage(spark, rows):
    usage_df = mix_by_curriculum(documents(spark, rows, SCHEMA))
    assert_same_rows(
        usage_df, [(doc_id, 0, 0, 0.0, 0, source, []) for doc_id, _, source in rows]
    )
