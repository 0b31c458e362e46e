"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kinrank.llm import queries, radix
from kinrank.llm.repeats import remove_duplicate_substrings
from tests.helpers import assert_same_rows, data_dir, fetch
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    """Return the document ID, encoded text, removed spans and retained bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]

    def hash_windows(text: bytes):
        starts = range(len(text) - length + 1)
        return (hashlib.md5(text[start : start + length]).digest() for start in starts)

    counts = Counter(digest for text in texts for digest in hash_windows(text))
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start, digest in enumerate(hash_windows(text)):
            if counts[digest] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        retained = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, text, spans, retained))
    return results


def assert_matches_brute_force(df, rows, length, **options):
    actual = remove_duplicate_substrings(df, length, **options).collect()
    assert_same_rows(
        [
            (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept))
            for row in actual
        ],
        [
            (doc_id, spans, retained)
            for doc_id, _, spans, retained in brute_force(rows, length)
        ],
    )


def test_removes_duplicate_substrings(spark):
    rows = [
        (1, "xxabcdyy"),
        (2, "zabcd"),
        (3, "ab"),
        (4, "cd"),
        (5, "qqqqq"),
        (6, "rrrr"),
    ]
    retained = {
        row.doc_id: row.kept
        for row in remove_duplicate_substrings(
            make_documents_df(spark, rows), 4
        ).collect()
    }
    assert retained == {1: b"xxyy", 2: b"z", 3: b"ab", 4: b"cd", 5: b"", 6: b"rrrr"}


def test_edge_case_rows_and_passages_at_length_threshold(spark):
    passage = make_prose(0, 200).encode("ascii", "ignore").decode()
    cross_chunk_passage = make_prose(9005, 60_000)[59_000:64_000]
    rows = make_edge_case_rows() + [
        (1, f"<{passage[:399]}>"),
        (2, f"[{passage[:399]}]"),
        (3, f"é{passage[500:900]}é"),
        (4, f"ĩ{passage[500:900]}è"),
        (5, "spam " * 30_000),
        (6, "a" * 400),
        (7, "b" * 401),
        (8, cross_chunk_passage),
    ]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, rows), "anchor", "removed", "kept"
    )
    assert_matches_brute_force(corpus_df, rows, 400)


def test_splits_oversized_buckets_without_missing_duplicates(spark_at_scale):
    rng = random.Random(1)
    passage = make_prose(1, 40)
    line = make_prose(2, 15)
    rows = [
        (
            n,
            make_prose(100 + n, 20)
            + rng.choice([passage, line])
            + make_prose(200 + n, 20),
        )
        for n in range(60)
    ]
    assert_matches_brute_force(
        make_documents_df(spark_at_scale, rows), rows, 130, bucket_runs=4
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_rejects_zero_window_length(spark):
    with pytest.raises(ValueError):
        remove_duplicate_substrings(make_documents_df(spark, []), length=0)


@given(st.text("ab\0", min_size=20, max_size=80), st.integers(1, 20))
def test_radix_passes_find_exactly_the_repeated_windows(text, length):
    data = (text + text[5:]).encode()
    windows = [data[start : start + length] for start in range(len(data) - length + 1)]
    starts = np.arange(len(windows))
    actual = radix.find_repeated_starts(data, starts, np.zeros_like(starts), length)
    assert sorted(actual) == [
        start for start, window in enumerate(windows) if windows.count(window) > 1
    ]


def test_report_on_sample_corpus(spark):
    input_dir = data_dir("sf0.001")
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, text, spans, retained in brute_force(
            fetch(input_dir, "SELECT doc_id, text FROM documents"), 400
        )
    ]
    assert_same_rows(queries.suffix_dedup(spark, input_dir).collect(), expected)
