"""Tests for the corpus queries on the sample tables: output schemas, train/holdout splits and results."""

import hashlib
import re
import zlib

import duckdb
import pytest

from reviewmill.llm import queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm import test_secret_scan, test_simhash, test_suffix_dedup
from tests.llm.corpus import read_sample_rows, words_of


@pytest.fixture(scope="module")
def texts(data_root) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_sample_rows(data_root, "documents")
    }


@pytest.fixture
def run(spark, data_root):
    def check_and_collect_leading_columns(
        query, schema: str, scale: str = "sf0.001"
    ) -> list:
        expected_dtypes = [tuple(column.split()) for column in schema.split(", ")]
        result_df = query(spark, f"{data_root}/{scale}")
        assert result_df.dtypes[: len(expected_dtypes)] == expected_dtypes
        return result_df.select(result_df.columns[: len(expected_dtypes)]).collect()

    return check_and_collect_leading_columns


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def checksum(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


def test_exact_duplicates_match_reference_sql(run, data_root):
    schema = "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    documents = duckdb.read_parquet(f"{data_root}/sf0.01/documents.parquet")
    expected = documents.query("documents", queries_sql.EXACT_DUPLICATES).fetchall()
    assert_same_rows(run(queries.exact_duplicates, schema, "sf0.01"), expected)


def test_language_model_fits_only_on_training_split(run, texts):
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint"
    rows = run(
        queries.language_model_scores, f"{schema}, base_score double, score double"
    )
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: checksum(doc_id) % 7 == 2 for doc_id in texts
    }
    training_rows = [row for row in rows if not row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(len(words_of(texts[row.doc_id])) + 1 for row in training_rows)
    }
    assert all(row.n_known == row.n_tokens for row in training_rows) and all(
        row.score < 0 for row in rows
    )


def test_pseudonymisation_replaces_all_pii_and_preserves_other_text(run, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) [\d-]+|\b\d{16}\b|\d+(?:\.\d+){3}"
    )
    rows = run(
        queries.pseudonymised_documents, "doc_id bigint, text string, n_entities bigint"
    )
    assert len(rows) == len(texts) and sum(row.n_entities for row in rows) > 5
    for doc_id, text, _ in rows:
        assert not set(pii_pattern.findall(text)) & set(
            pii_pattern.findall(texts[doc_id])
        )
        assert pii_pattern.split(text) == pii_pattern.split(texts[doc_id])


def test_curriculum_mix_meets_each_target(run, texts):
    rows = run(
        queries.curriculum_mix,
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    )
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(words_of(text)) for doc_id, text in texts.items()
    }
    for source_key in {row[2:4] for row in rows}:
        assert sum(
            row.taken for row in rows if row[2:4] == source_key
        ) == pytest.approx(source_key[1], abs=0.5)


def test_benchmark_contamination_detects_verbatim_copies(run, texts, data_root):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_texts = [
        normalize_text(row["text"]) for row in read_sample_rows(data_root, "benchmark")
    ]
    expected = [
        (doc_id, any(map(normalize_text(text).__contains__, benchmark_texts)))
        for doc_id, text in texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        run(queries.benchmark_contamination, "doc_id bigint, contaminated boolean"),
        expected,
    )


def test_repeated_passages(run, texts):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    reference_rows = test_suffix_dedup.reference_suffix_dedup(list(texts.items()), 400)
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in reference_rows
    ]
    assert_same_rows(run(queries.repeated_passages, schema), expected)


def test_secret_findings(run, texts):
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    for row in run(queries.secret_findings, schema):
        matches = test_secret_scan.find_secrets_by_pattern(texts[row.doc_id])
        spans = [":".join(map(str, finding)) for finding in matches]
        assert row[1:4] == tuple(
            sum(match_kind == kind for match_kind, _, _ in matches)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == sha256(",".join(spans).encode())
        assert set(spans) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            spans
        )


def test_near_duplicates(run, texts):
    rows = run(
        queries.near_duplicates,
        "doc_id bigint, fingerprint string, component_id bigint",
    )
    expected = {
        doc_id: f"{test_simhash.reference_simhash(text) % 2**64:016x}"
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.fingerprint for row in rows} == expected


def test_url_verdicts_block_spam_hosts_without_matching_rule(run, data_root):
    rows = run(
        queries.url_verdicts,
        "page_id bigint, host string, path string, rule string, verdict string",
        "sf0.1",
    )
    blocked_hosts = {
        row.host for row in rows if row.rule is None and row.verdict == "block"
    }
    assert len(rows) == len(read_sample_rows(data_root, "pages", "sf0.1"))
    assert blocked_hosts and all(
        re.search("bets|casino|pills|spam", host) for host in blocked_hosts
    )


def test_toxicity_recall_and_precision_on_held_out_documents(run, data_root):
    rows = run(
        queries.toxicity_scores,
        "doc_id bigint, held_out boolean, score double, predicted int",
        "sf0.1",
    )
    assert all(
        row.held_out == (checksum(row.doc_id) % 3 == 1)
        and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(data_root, "labels", "sf0.1")
    }
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.85
        and true_positives / (true_positives + false_positives) > 0.95
    )
