"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon is learned from all labelled texts, so it covers their languages. Training features are computed
with an out-of-fold lexicon to prevent target leakage. Otherwise a text's own rare words would leak its label,
and the trees would overfit to the lexicon features.

The lexicon may be of any size. Its strongest terms are serialised with each task; the remaining terms are
materialised and joined to the texts that contain them. Scores are the same either way.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from reviewmill.llm.boosting import CalibratedTrees, fit_calibrated
from reviewmill.llm.documents import select_keyed_texts, row_key, text_or_empty
from reviewmill.llm.toxicity_features import (
    FEATURES,
    STRENGTH_THRESHOLDS,
    Lexicon,
    extract_dense_features,
    read,
)
from reviewmill.llm.words import get_chunk_slices, iter_chunks
from reviewmill.scale.joins import auto_salted_join, prefilter
from reviewmill.scale.scratch import ScratchDir, materialize

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 30_000
# Maximum number of lexicon terms serialised with each task.
MAX_TERMS = 20_000
NUM_FOLDS = 5

# One strength column per held-out fold, followed by the strength over all folds.
_STRENGTH_COLUMNS = [
    f"strength_{held_out_fold}" for held_out_fold in range(NUM_FOLDS + 1)
]


@dataclass(frozen=True)
class ToxicityModel:
    """The strongest terms and calibrated trees, serialised with each task, plus a table of any remaining terms.

    That table stays readable until the training run's ``scratch_scope`` or the application ends.
    """

    lexicon: Lexicon
    trees: CalibratedTrees
    other_terms: DataFrame | None = None

    def scored(self, docs: DataFrame) -> DataFrame:
        """Return each input as a ``row`` struct with ``score``, the probability that its ``text`` is toxic.

        Null texts are scored as empty, and long texts are never truncated.
        """
        lexicon, trees = self.lexicon, self.trees

        @arrow_udf("double")
        def toxicity(texts: pa.Array, joined_terms: pa.Array) -> pa.Array:
            features = [
                extract_dense_features(
                    texts[chunk_slice],
                    _extend_lexicon(lexicon, joined_terms[chunk_slice], NUM_FOLDS),
                )
                for chunk_slice in get_chunk_slices(texts)
            ]
            return pa.array(
                trees.probabilities(
                    np.vstack([np.zeros((0, len(FEATURES))), *features])
                )
            )

        texts = docs.select(
            struct("*").alias("row"),
            row_key().alias("row_key"),
            text_or_empty().alias("text"),
        )
        return _with_joined_terms(texts, self.other_terms).select(
            "row", toxicity("text", "joined").alias("score")
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks by doc_id as ``toxic`` (1) or not (0).

    The lexicon includes every predictive term from all labelled texts; those beyond the ``max_terms`` strongest
    are looked up with a join. The trees and their calibration are fitted on a sample of at most
    ``max_training_rows`` texts, selected by a hash of the text.

    Label rows with a null are ignored. Texts are deduplicated and count as toxic if at least half of their labels
    are toxic; duplicate document rows do not increase a label's weight.
    If there are no toxic examples, or no examples at all, the model scores everything 0.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        examples = _build_training_examples(docs, labels, scratch)
        lexicons, other_terms = _split_lexicons(
            scratch.keep(_compute_term_strengths(examples)), max_terms
        )
        sample = _collect_feature_sample(
            examples, lexicons, other_terms, max_training_rows
        )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    trees = fit_calibrated(
        features, sample["toxic"].to_numpy(), sample["fold"].to_numpy()
    )
    return ToxicityModel(lexicons[NUM_FOLDS], trees, other_terms)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and ``score`` for each input row, including duplicate rows and null ids."""
    return model.scored(docs).select(
        col("row.doc_id").cast("bigint").alias("doc_id"), "score"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns. Only ``other_terms`` cause a shuffle."""
    return model.scored(docs).filter(col("score") < threshold).select("row.*")


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return distinct labelled texts with ``row_key``, ``toxic``, ``lot`` (a sampling key from 0 to 1) and ``fold``."""
    texts = select_keyed_texts(docs)
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("double")
    ).dropna()
    # Reduce both sides first to avoid a many-to-many join between duplicate rows and duplicate labels.
    vote_margins = valid_labels.groupBy("doc_id").agg(
        F.sum(col("toxic") - 0.5).alias("lead")
    )
    labelled_texts = (
        texts.select("doc_id", "row_key", xxhash64("text").alias("digest"))
        .distinct()
        .join(vote_margins, "doc_id")
    )
    majority_labels = labelled_texts.groupBy("digest").agg(
        F.min("row_key").alias("row_key"),
        (F.sum("lead") >= 0).cast("int").alias("toxic"),
    )
    majority_labels = scratch.keep(majority_labels)
    sampling_key = shiftrightunsigned("digest", 11) / 2**53
    fold = pmod("digest", lit(NUM_FOLDS))
    examples = (
        prefilter(texts, majority_labels.select("row_key"))
        .dropDuplicates(["row_key"])
        .join(majority_labels, "row_key")
    )
    return scratch.keep(
        examples.select(
            "row_key", "text", "toxic", sampling_key.alias("lot"), fold.alias("fold")
        )
    )


def _iter_term_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each term type, yield the vocabulary and the term and text indices of each distinct (term, text) pair."""
    tokenised = read(texts)
    for terms in tokenised.terms():
        encoded = terms.dictionary_encode(null_encoding="encode")
        term_indices = encoded.indices.to_numpy().astype(np.int64)[tokenised.codes]
        pair_keys = np.sort(term_indices * len(texts) + tokenised.words.owner)
        yield encoded.dictionary, *np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
        )


def _compute_term_strengths(examples: DataFrame) -> DataFrame:
    """Compute each term's strengths, keeping terms where at least one reaches the lowest feature threshold."""
    count_columns = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            column_indices = (
                chunk["toxic"].to_numpy() * NUM_FOLDS + chunk["fold"].to_numpy()
            )
            for vocabulary, term_indices, text_indices in _iter_term_occurrences(
                chunk["text"]
            ):
                num_terms = len(vocabulary)
                counts = np.bincount(
                    column_indices[text_indices] * num_terms + term_indices,
                    minlength=len(count_columns) * num_terms,
                )
                yield pa.record_batch(
                    [vocabulary, *counts.reshape(len(count_columns), num_terms)],
                    ["term", *count_columns],
                )

    def compute_strength(held_out_fold: int) -> Column:
        folds = [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
        toxic, clean = (
            sum(col(f"{label}_{fold}") for fold in folds)
            for label in ("toxic", "clean")
        )
        return _wilson_lower_bound(toxic, clean).alias(_STRENGTH_COLUMNS[held_out_fold])

    partial_counts = examples.mapInArrow(
        count_terms,
        ", ".join(["term string", *(f"{column} bigint" for column in count_columns)]),
    )
    counts = (
        partial_counts.dropna()
        .groupBy("term")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
    )
    strengths = counts.select("term", *map(compute_strength, range(NUM_FOLDS + 1)))
    return strengths.filter(greatest(*_STRENGTH_COLUMNS) >= STRENGTH_THRESHOLDS[0])


def _split_lexicons(
    terms: DataFrame, max_terms: int
) -> tuple[list[Lexicon], DataFrame | None]:
    """Return lexicons of the top terms (one per held-out fold, then one over all folds) and any remaining terms."""
    top_terms = terms.orderBy(greatest(*_STRENGTH_COLUMNS).desc(), "term").limit(
        max_terms
    )
    top_terms_table = top_terms.toArrow()
    vocabulary = top_terms_table["term"].combine_chunks()
    lexicons = [
        Lexicon(vocabulary, top_terms_table[column].to_numpy())
        for column in _STRENGTH_COLUMNS
    ]
    if terms.count() <= max_terms:
        return lexicons, None
    return lexicons, materialize(
        terms.join(broadcast(top_terms.select("term")), "term", "left_anti")
    )


def _with_joined_terms(texts: DataFrame, terms: DataFrame | None) -> DataFrame:
    """Add ``joined`` to rows of ``row_key`` and ``text``: the entries of ``terms`` found in the text, or null."""
    if terms is None:
        fields = ", ".join(f"{column}: double" for column in _STRENGTH_COLUMNS)
        return texts.withColumn(
            "joined", lit(None).cast(f"array<struct<term: string, {fields}>>")
        )

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for vocabulary, term_indices, text_indices in _iter_term_occurrences(
                chunk["text"]
            ):
                yield pa.record_batch(
                    {
                        "row_key": chunk["row_key"].take(text_indices),
                        "term": vocabulary.take(term_indices),
                    }
                )

    scratch = ScratchDir(texts.sparkSession)
    occurrences = (
        texts.select("row_key", "text")
        .mapInArrow(extract_terms, "row_key binary, term string")
        .dropna()
    )
    occurrences = scratch.advance(
        prefilter(occurrences, terms.select("term")).distinct()
    )
    matched_terms = auto_salted_join(occurrences, terms, ["term"], ["row_key"])
    terms_by_row = matched_terms.groupBy("row_key").agg(
        collect_list(struct("term", *_STRENGTH_COLUMNS)).alias("joined")
    )
    return texts.join(scratch.advance(terms_by_row), "row_key", "left")


def _extend_lexicon(
    lexicon: Lexicon, joined_terms: pa.Array, held_out_fold: int
) -> Lexicon:
    """Return the lexicon extended with the terms joined to a batch of texts."""
    entries = joined_terms.flatten()
    terms = pa.concat_arrays(
        [lexicon.terms, entries.field("term").cast(lexicon.terms.type)]
    )
    return Lexicon(
        terms,
        np.append(
            lexicon.strengths,
            entries.field(_STRENGTH_COLUMNS[held_out_fold]).to_numpy(),
        ),
    )


def _wilson_lower_bound(positives: Column, negatives: Column) -> Column:
    """Return the lower bound of the Wilson score interval (z = 2) for the proportion of positives."""
    return (
        positives
        + 2
        - 2 * sqrt(positives / greatest(positives + negatives, lit(1)) * negatives + 1)
    ) / (positives + negatives + 4)


def _collect_feature_sample(
    examples: DataFrame,
    lexicons: list[Lexicon],
    other_terms: DataFrame | None,
    max_rows: int,
) -> pa.Table:
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in range(NUM_FOLDS):
                for chunk in iter_chunks(
                    [batch.filter(batch["fold"].to_numpy() == fold)]
                ):
                    features = extract_dense_features(
                        chunk["text"],
                        _extend_lexicon(lexicons[fold], chunk["joined"], fold),
                    )
                    yield chunk.select(["toxic", "lot", "fold"]).append_column(
                        "features", pa.array(features.tolist())
                    )

    sample = _with_joined_terms(
        examples.filter(col("lot") <= max_rows / max(examples.count(), 1)), other_terms
    )
    featurised = sample.mapInArrow(
        featurise, "toxic int, lot double, fold bigint, features array<double>"
    )
    return featurised.orderBy("lot").limit(max_rows).toArrow()
