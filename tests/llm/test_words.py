"""Tests for the vectorised tokenisation, hashing and chunking helpers."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmill.llm import words
from tests.llm.corpus import words_of

TEXTS_STRATEGY = st.lists(
    st.text(" \t\n\x0b\x0c\r\x00\x1c\u00a0abé", max_size=40), max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace_only(texts):
    result = words.split_words(pa.array(["before", *texts], pa.string())[1:])
    tokens = result.tokens.to_pylist()
    assert [
        tokens[start:end] for start, end in zip(result.bounds, result.bounds[1:])
    ] == list(map(words_of, texts))


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_batch_independent_and_distinct_per_string(texts):
    batch_hashes = words.hash_strings(
        pa.array(["before", *texts], pa.string())[1:]
    ).tolist()
    assert batch_hashes == [words.hash_strings(pa.array([text]))[0] for text in texts]
    assert len(set(batch_hashes)) == len(set(texts))


def test_chunking_preserves_all_texts_without_splitting_them(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 10)
    texts = ["", "a" * 35, "b" * 4, "c" * 4, "", "d" * 9]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in words.iter_chunks([pa.record_batch({"text": texts})])
    ]
    assert len(chunks) > 2 and sum(chunks, []) == texts
