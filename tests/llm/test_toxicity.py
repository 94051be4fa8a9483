"""Tests for the toxicity model on held-out rows, plus unit tests for its components. The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reviewmill.llm.boosting import fit_calibrated, fit_isotonic
from reviewmill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from reviewmill.llm.toxicity_features import FEATURES, Lexicon, extract_dense_features
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.rows import make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blazzard", "wexhead", "dafter", "chezzle", "fabbajab"]


def generate_comment(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randrange(20, 120)).split() + rng.sample(
        INSULTS, 3
    ) * (doc_id % 5 == 0)
    return " ".join(rng.sample(words, len(words)))


ROWS = [
    *((doc_id, generate_comment(doc_id)) for doc_id in range(400)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels += [
        (0, 1),
        (None, 1),
        (301, None),
        (999, 0),
        (1000, 0),
        (1001, 0),
        (5000, 1),
    ]
    return train_toxicity(
        documents(spark, ROWS),
        make_df(spark, LABEL_SCHEMA, labels),
        max_training_rows=250,
    )


def test_classifies_held_out_and_edge_case_rows(spark, model):
    scores = score_toxicity(documents(spark, ROWS[300:]), model).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    expected = [(doc_id, doc_id in range(300, 400, 5)) for doc_id, _ in ROWS[300:]]
    assert_same_rows([(row.doc_id, row.score >= 0.7) for row in scores], expected)


def test_drop_toxic_detects_obfuscation_and_preserves_clean_rows(spark, model):
    obfuscated_row = (1, f"{generate_text(1, 40)} BL@ZZ4RD! w.e.x.h.e.a.d chezzlers")
    assert_same_rows(
        drop_toxic(documents(spark, [obfuscated_row, *make_edge_case_rows()]), model),
        documents(spark, make_edge_case_rows()),
    )


@pytest.mark.parametrize("max_terms", [0, 2])
def test_scores_match_for_in_memory_and_joined_lexicon(spark, max_terms):
    docs_df = documents(spark, ROWS)
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )
    in_memory_model = train_toxicity(docs_df, labels_df)
    join_model = train_toxicity(docs_df, labels_df, max_terms=max_terms)
    clean_rows = drop_toxic(docs_df, join_model).collect()
    assert len(ROWS) - len(clean_rows) == 80
    assert_same_rows(clean_rows, drop_toxic(docs_df, in_memory_model).collect())
    assert_same_rows(
        score_toxicity(docs_df, join_model), score_toxicity(docs_df, in_memory_model)
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["no_labels", "none_toxic"]
)
def test_scores_are_zero_without_positive_labels(spark, labels):
    docs_df = documents(spark, ROWS[:10])
    trained_model = train_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    assert {row.score for row in score_toxicity(docs_df, trained_model).collect()} == {
        0.0
    }
    assert score_toxicity(documents(spark, []), trained_model).collect() == []


def test_duplicate_rows_do_not_bias_lexicon_weights(spark):
    toxic_texts = [f"{generate_text(seed, 10)} blazzard" for seed in range(20)]
    rows = [*enumerate(toxic_texts * 2), *[*enumerate(toxic_texts, 100)] * 5]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in dict(rows)]
    lexicon = train_toxicity(
        documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels)
    ).lexicon
    assert lexicon.strengths_of(pa.array(["blazzard"]))[0] > 0.8


def test_extracts_dense_features_from_short_texts():
    lexicon = Lexicon(pa.array(["dafter", "wexh*"]), np.array([0.8, 0.4]))
    features = extract_dense_features(
        pa.array(["YOU d4fter, big wexheads!", "", "dafter dafter", "you"]), lexicon
    )
    targeted, empty, untargeted, _ = (dict(zip(FEATURES, row)) for row in features)
    assert [
        targeted[f"lexicon_density_{strength}"] for strength in (0.3, 0.7, 0.9)
    ] == [0.5, 0.25, 0]
    assert targeted["second_person_proximity"] == pytest.approx(0.8 + 0.4 * 0.6)
    assert [
        targeted[f"{name}_rate"] for name in ("capitals", "punctuation", "obfuscation")
    ] == [0.25, 0.5, 0.25]
    assert set(empty.values()) == {0}
    assert (
        untargeted["second_person_proximity"],
        untargeted["lexicon_variety_0.3"],
    ) == (0, 1)


def test_isotonic_regression_pools_violators_and_ties():
    margins, rates = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert np.interp([0, 1, 2, 3, 4, 5, 9], margins, rates).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        1,
        1,
    ]


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((9000, 3))
    true_probabilities = np.where(
        (features[:, 0] > 0.5) & (features[:, 1] < 0.4), 0.9, 0.1
    )
    labels = (rng.random(9000) < true_probabilities).astype(int)
    classifier = fit_calibrated(features[:6000], labels[:6000], np.arange(6000) % 5)
    assert (
        np.abs(
            classifier.probabilities(features[6000:]) - true_probabilities[6000:]
        ).mean()
        < 0.03
    )
