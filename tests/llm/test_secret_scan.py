"""Tests for secret scanning against Python regex and entropy reference implementations. All credentials are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from reviewmill.llm.secret_scan import max_window_entropy, scan_secrets
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows
from tests.rows import get_query_plan

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
RANDOM_KEY = "q7Zx2Lm9Vb4Tn8Kc1Rw6Yd3H"


def find_secrets_by_pattern(text: str | None) -> list[tuple]:
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_pattern_matches_report_code_point_offsets(spark, either_ansi_mode):
    parts = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "toKen",
        '"',
        " ",
        "=",
        ": ",
        "\n",
        "\U0001f600",
        "AKIA",
    ]
    parts += ["0a1b2c3d", "9f8e7d6", "Q7ZX2LM", "secret=", "x" * 11]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(200)] + [
        "0123456789abcdef é " * 3000
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    pattern_findings = F.filter("findings", lambda finding: finding["entropy"].isNull())
    spans = transform(pattern_findings, lambda finding: finding.dropFields("entropy"))
    result_df = scan_secrets(documents(spark, rows)).select("doc_id", spans)
    assert {
        finding[0] for text in texts for finding in find_secrets_by_pattern(text)
    } == set(SECRET_PATTERNS)
    assert_same_rows(
        result_df, [(doc_id, find_secrets_by_pattern(text)) for doc_id, text in rows]
    )


def test_flags_high_entropy_strings_by_charset_unless_allowlisted(spark):
    expected_kinds = {
        RANDOM_KEY: ["entropy_alphanumeric"],
        "A" * 200 + RANDOM_KEY + "A" * 200: ["entropy_alphanumeric"],
        "q7Zx/Lm9Vb+Tn8Kc1Rw6Yd==": ["entropy_base64"],
        "Q7ZX2LM5VB4TN6KC3RWJYD": ["entropy_base32"],
        "9233A8ECF7C5B09FE5949719": ["entropy_hex"],
        "9233a8ecf7c5b09fe5949719": ["hex", "entropy_hex"],
        "a1a1a1a1a1a1a1a1a1a1a1a1": ["hex"],
        RANDOM_KEY[:19]: [],
        RANDOM_KEY + "EXAMPLE": [],
        "3f2b8c1e-9d4a-47b6-a0c5-7e1d2f9b8a34": [],
        "QuickBrownFoxJumpsOverLazyDog": [],
        "docs/quick-brown-fox/2024/jumps": [],
    }
    rows = (
        scan_secrets(
            documents(spark, enumerate(f"é {text}." for text in expected_kinds))
        )
        .orderBy("doc_id")
        .collect()
    )
    for (text, kinds), row in zip(expected_kinds.items(), rows):
        assert [finding[:3] for finding in row.findings] == [
            (kind, 2, 2 + len(text)) for kind in kinds
        ], text


def test_custom_allowlist_does_not_suppress_pattern_matches(spark):
    docs_df = documents(spark, [(0, f"token: {RANDOM_KEY}")])
    kinds = [
        scan_secrets(docs_df, allowlist).select("findings.kind").first()[0]
        for allowlist in ([], ["^q7Z"])
    ]
    assert kinds == [["assign", "entropy_alphanumeric"], ["assign"]]


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(string.hexdigits[: 1 + i % 22], k=rng.randrange(20, 90)))
        for i in range(60)
    ]

    def entropy(window: str) -> float:
        return -sum(
            count / 20 * math.log2(count / 20) for count in Counter(window).values()
        )

    result_df = documents(spark, enumerate(texts)).select(
        "text", max_window_entropy(col("text"), string.hexdigits, 20)
    )
    for text, max_entropy in result_df.collect():
        assert max_entropy == pytest.approx(
            max(entropy(text[i : i + 20]) for i in range(len(text) - 19)), abs=1e-6
        )


def test_scan_plan_has_no_shuffle_or_python_udf(spark):
    docs_df = spark.range(3).selectExpr("id doc_id", "string(id) text")
    assert not re.search("Exchange|Python|Arrow", get_query_plan(scan_secrets(docs_df)))
    assert scan_secrets(documents(spark, [])).collect() == []
