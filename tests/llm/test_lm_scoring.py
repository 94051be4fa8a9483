"""Test language model scores against a reference based on exact n-gram counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from reviewmill.llm import bloom, language_model
from reviewmill.llm.language_model import CONTEXT_WEIGHT, HALF_TRUST_COUNT, train
from reviewmill.llm.lm_scoring import score_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words_of

PHRASES = [generate_text(seed, 4, vocabulary=300) for seed in range(50)]


def generate_sentence(seed: int) -> str:
    return " ".join(random.Random(seed).choices(PHRASES, k=12))


TRAINING_ROWS = [
    *((doc_id, generate_sentence(doc_id)) for doc_id in range(100)),
    *make_edge_case_rows(),
]
SCORING_ROWS = [
    *TRAINING_ROWS[:5],
    *make_edge_case_rows(),
    (200, generate_sentence(200).upper()),
    (201, "never seen </s> É"),
]


def tokenize(text: str | None) -> list[str]:
    return [*words_of(text), ""]


def reference_score(text: str | None, counts: Counter, order: int, total: int) -> float:
    """Compute the model's score from quantized counts, without Bloom filter false positives."""

    def get_quantized_count(ngram: tuple) -> float:
        return float(bloom.expected_counts(np.array(counts[ngram].bit_length())))

    tokens, score = ("", *tokenize(text)), 0.0
    for end in range(2, len(tokens) + 1):
        probability = (get_quantized_count(tokens[end - 1 : end]) + 1) / total
        for start in range(end - 2, max(end - order, 0) - 1, -1):
            context_count = get_quantized_count(tokens[start : end - 1])
            weight = CONTEXT_WEIGHT / (context_count + HALF_TRUST_COUNT)
            probability = (
                weight * get_quantized_count(tokens[start:end])
                + (1 - weight * context_count) * probability
            )
        score += math.log10(probability)
    return score


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "GRAMS_PER_SHARD", 20_000)
        return train(documents(spark, TRAINING_ROWS), order=3)


@pytest.fixture(scope="module")
def scores(spark, model):
    return score_documents(documents(spark, SCORING_ROWS), model).collect()


def test_baseline_matches_exact_unigram_scores(model, scores):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 1) / total) for count in token_counts),
        )
        for doc_id, token_counts in (
            (doc_id, [counts[token] for token in tokenize(text)])
            for doc_id, text in SCORING_ROWS
        )
    ]
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert_same_rows([row[:4] for row in scores], expected)


def test_scores_match_reference_within_tolerance(model, scores):
    sequences = [("", *tokenize(text)) for _, text in TRAINING_ROWS]
    counts = Counter(
        tokens[i : i + n]
        for tokens in sequences
        for n in (1, 2, 3)
        for i in range(n == 1, len(tokens) - n + 1)
    )
    for doc_id, text in [*SCORING_ROWS[:5], *SCORING_ROWS[-2:]]:
        [score] = [row.score for row in scores if row.doc_id == doc_id]
        assert score == pytest.approx(
            reference_score(text, counts, 3, model.add_one_total), rel=0.03
        )


def test_scores_are_unchanged_without_broadcast(spark, model, scores):
    assert model.shard_count > 3
    assert_same_rows(
        score_documents(documents(spark, SCORING_ROWS), model, 0, 0), scores
    )


def test_scores_are_unchanged_with_partial_vocabulary_join(spark, model, scores):
    assert_same_rows(
        score_documents(
            documents(spark, SCORING_ROWS), model, max_vocabulary_bytes=10_000
        ),
        scores,
    )


def test_unseen_text_scores_above_baseline_and_reversed_text_below(spark, model):
    words = generate_sentence(300).split()
    rows = [(0, " ".join(words)), (1, " ".join(reversed(words)))]
    original_row, reversed_row = sorted(
        score_documents(documents(spark, rows), model).collect()
    )
    assert original_row.score > original_row.base_score > reversed_row.score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = np.append(rng.zipf(2, 20_000), np.zeros(20_000, int))
    shard = bloom.build_shard(keys[:20_000], counts[:20_000])
    level_errors = (
        bloom.LogFrequencyFilter(shard, np.array([0, len(shard)])).levels(keys)
        - np.frexp(counts)[1]
    )
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02


def test_handles_empty_training_or_scoring_corpus(spark, model):
    empty_model = train(documents(spark, []))
    assert score_documents(documents(spark, [(1, "a b")]), empty_model).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert score_documents(documents(spark, []), model).collect() == []
