"""Tests for substring deduplication against brute-force window counts, and suffix sorting against Python's sort."""

import random
import re
import tracemalloc
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from reviewmill.llm import suffix_dedup
from reviewmill.llm.suffix_dedup import remove_duplicate_substrings
from reviewmill.llm.suffix_sort import FIRST_BASE, sort_suffixes
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_suffix_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        expected.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduped,
            )
        )
    return expected


def test_matches_reference_on_overlaps_duplicates_periodic_texts_and_edge_cases(spark):
    passage = generate_text(1, 200)
    long_text = make_edge_case_rows()[4][1]
    texts = [
        *(
            f"{generate_text(10 + i, 30)}{passage[i * 37 : i * 37 + 380 + i * 5]}{generate_text(40 + i, 30)}"
            for i in range(12)
        ),
        *(
            f"{delimiter}{generate_text(length, 90)[:length]}{delimiter}"
            for length in (399, 400, 401)
            for delimiter in "<>"
        ),
        f"{generate_text(2, 70)} twice in one text {generate_text(2, 70)}",
        *(
            "a" * 400,
            "b" * 401,
            "x" + "cd" * 900 + "y",
            "é€ " * 300,
            generate_text(3, 45) * 3,
        ),
        long_text[suffix_dedup.BLOCK_WINDOWS - 300 :][:900],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        reference_suffix_dedup(rows, 400),
    )


def test_removes_multi_megabyte_duplicate_at_exact_byte_offsets(spark):
    duplicate_text = random.Random(1).randbytes(1_500_000).hex()
    result_df = remove_duplicate_substrings(
        documents(spark, [(1, f"<{duplicate_text}>"), (2, f"[[{duplicate_text}]")])
    )
    assert_same_rows(
        result_df,
        [
            (1, 3_000_002, [(1, 3_000_001)], b"<>"),
            (2, 3_000_003, [(2, 3_000_002)], b"[[]"),
        ],
    )


@pytest.mark.parametrize("window", [1, 14])
def test_matches_reference_on_random_binary_alphabet_texts(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(60)
    ]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows), window),
        reference_suffix_dedup(rows, window),
    )


def test_splits_skewed_keys_without_missing_duplicates(spark, many_tasks, monkeypatch):
    recorded_args = []
    original_fn = suffix_dedup._narrowed
    monkeypatch.setattr(
        suffix_dedup,
        "_narrowed",
        lambda *args: recorded_args.append(args[-1]) or original_fn(*args),
    )
    rng = random.Random(4)

    def generate_context() -> str:
        return "".join(rng.choices([generate_text(seed, 3) for seed in range(3)], k=6))

    rows = [
        (
            doc_id,
            generate_context()
            + generate_text(doc_id % 2, 30 + 50 * (doc_id % 2))
            + generate_context(),
        )
        for doc_id in range(120)
    ]
    rows += [
        (
            doc_id,
            generate_text(doc_id, 40)
            + generate_text(1, 80)
            + generate_text(-doc_id - 99, 40),
        )
        for doc_id in range(200, 230)
    ]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows), max_segments_per_key=3),
        reference_suffix_dedup(rows, 400),
    )
    assert recorded_args == [16, 1]


@pytest.mark.parametrize("base", [FIRST_BASE, 1], ids=["good_base", "colliding_base"])
def test_sorts_suffixes_within_groups_despite_hash_collisions(base):
    text = "".join(random.Random(5).choices("ab", k=300)).encode()
    starts = np.arange(300)
    groups = [range(0, 1), range(1, 38), range(38, 300)]
    result = sort_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        300 - starts,
        np.array(list(map(len, groups))),
        base,
    )
    suffix_arrays = [sorted(group, key=lambda start: text[start:]) for group in groups]
    lcp_arrays = [
        [
            0,
            *(
                len(commonprefix([text[a:], text[b:]]))
                for a, b in zip(order, order[1:])
            ),
        ]
        for order in suffix_arrays
    ]
    assert (result.order.tolist(), result.shared.tolist()) == (
        sum(suffix_arrays, []),
        sum(lcp_arrays, []),
    )


def test_sorts_large_segment_batch_with_bounded_memory():
    rng = random.Random(6)
    texts = [text for _ in range(3_333) for text in [rng.randbytes(600)] * 3]
    rows = [
        {"key": i // 3, "segment_id": i, "lead": 100, "data": text, "copies": 1}
        for i, text in enumerate(texts)
    ]
    batch = pa.RecordBatch.from_pylist(rows)
    tracemalloc.start()
    try:
        covered_ranges = pa.Table.from_batches(
            suffix_dedup._find_covered_ranges([batch[:9_001], batch[9_001:]], 400)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert covered_ranges.to_pylist() == [
        {"segment_id": i, "first": 0, "last": 600} for i in range(len(texts))
    ]
    assert peak_bytes < 80 * 2**20


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
