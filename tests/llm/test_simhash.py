"""Tests for SimHash clustering against reference fingerprints and an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from kinrank.llm import queries
from kinrank.llm.bitslice import find_pairs_within_radius
from kinrank.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    build_spanning_edges,
)
from tests.helpers import assert_same_rows, data_dir, fetch
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    table,
    with_conflicting_columns,
)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def within(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    ]


def brute_force(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = groups(fingerprints, within(fingerprints, 2))

    def get_min_doc_id(fingerprint: int) -> int | None:
        ids = [
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint] and doc_id is not None
        ]
        return min(ids, default=None)

    return [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


def make_fingerprint_cluster(seed: int, size: int, num_variable_bits: int) -> list[int]:
    """Generate distinct fingerprints within Hamming distance 5 of a random centre."""
    rng = random.Random(seed)
    centre = rng.getrandbits(63)
    variable_bits = rng.sample(range(63), num_variable_bits)
    flips = (rng.sample(variable_bits, rng.randint(0, 5)) for _ in range(size))
    return sorted(
        {centre ^ sum(1 << bit for bit in flipped_bits) for flipped_bits in flips}
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_comparison_matches_brute_force_per_bucket(radius):
    fingerprints = (make_fingerprint_cluster(radius, 400, 20) * 2)[:330]
    bucket_ends = np.repeat([1, 64, 65, 200, 330], [1, 63, 1, 135, 130])
    batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), bucket_ends, radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, j in combinations(range(330), 2)
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark_at_scale):
    fingerprints = make_fingerprint_cluster(1, 500, 40) + make_fingerprint_cluster(
        2, 200, 12
    )
    fingerprints_df = table(
        spark_at_scale, [(value,) for value in fingerprints], fingerprint=pa.int64()
    )
    edges = build_spanning_edges(fingerprints_df, radius=2, bucket_size=16).collect()
    assert groups(fingerprints, edges) == groups(fingerprints, within(fingerprints, 2))


def test_edge_case_rows_and_near_duplicates(spark_at_scale):
    original = make_prose(1, 3000)
    rows = make_edge_case_rows() + [
        (n, f"{original} {make_prose(n, n)}") for n in range(1, 12)
    ]
    rows += [(20, "Two words"), (21, "two\tWORDS"), (22, "É"), (23, "é")]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark_at_scale, rows), "fingerprint", "component", "first"
    )
    actual = cluster_near_duplicates(corpus_df).collect()
    expected = brute_force(rows)
    assert len({row[1] for row in expected if row[2] == 1}) > 1
    assert_same_rows(
        [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual], expected
    )


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (3, "a b c d"),
        (2, "A B C D"),
        (2, "A B C D"),
        (None, "a b c d"),
        (None, "other"),
    ]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "is_first"
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert_same_rows(
        [row[:2] for row in deduplicated_df.collect()],
        [(2, "A B C D"), (None, "other")],
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_report_on_sample_corpus(spark):
    input_dir = data_dir("sf0.01")
    expected = brute_force(fetch(input_dir, "SELECT doc_id, text FROM documents"))
    assert_same_rows(
        queries.simhash_classes(spark, input_dir).collect(),
        [
            (doc_id, f"{fingerprint:016x}", component)
            for doc_id, fingerprint, component in expected
        ],
    )
