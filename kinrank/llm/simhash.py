"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002).

Fingerprints within Hamming distance ``r`` match on at least one of any ``r + 1`` disjoint sets of
bits, so they share a bucket keyed by that set. A bucket too large for one task is recursively split
on its remaining bits, which loses no edges regardless of skew. Comparisons within a bucket are
bit-sliced (see :mod:`kinrank.llm.bitslice`), and tasks emit a spanning forest rather than all pairs.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, count, expr

from kinrank.llm.bitslice import BITS, unpack_bits, find_pairs_within_radius
from kinrank.llm.blocks import Batches, group_start_mask, rebatch_by_group
from kinrank.llm.documents import (
    join_by_document_key,
    document_key,
    text_bytes,
    drop_by_document_key,
)
from kinrank.operators.graphs import connected_components
from kinrank.operators.joins import LookupTable, lookup
from kinrank.sources.scratch import keeps_only_result, materialize

HASH_SEED = 42
BUCKET_SIZE = 1024
CHUNK_BYTES = 2**18
BLOCK_ROWS = 2**16
WHITESPACE_PATTERN = re.compile(rb"\s|\Z")


def fingerprint(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text with too few words
    forms a single shingle; null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [_simhash(text.as_py(), shingle_words) for text in texts]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return arrow_udf(fingerprint_batch, "long")(text_bytes(text_col))


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``radius``.

    Texts without words all have fingerprint 0, so they share a cluster. Duplicate rows are
    preserved and get the same values. Null ids sort last.

    Args:
        bucket_size: Maximum number of fingerprints compared per bucket. Does not affect the result.

    Returns:
        The documents with their ``fingerprint``, ``component_id`` (the smallest ``doc_id`` in the
        cluster) and ``is_first`` (whether the document is the representative that supplied that id).
    """
    return join_by_document_key(
        documents,
        _compute_clusters(documents, shingle_words, radius, bucket_size).drop("rows"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per cluster, from the document with the smallest id.

    Texts without words form one cluster. Columns are unchanged, and empty input gives empty output.
    """
    clusters = _compute_clusters(documents, shingle_words, radius, bucket_size)
    unique_rows = drop_by_document_key(
        documents, clusters.filter("NOT is_first OR rows > 1")
    )
    # dropDuplicates sorts the texts, so apply it only to rows known to have duplicates.
    duplicate_keys = clusters.filter("is_first AND rows > 1").select("key")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = join_by_document_key(documents, duplicate_keys, how="left_semi")
    return unique_rows.union(duplicate_rows.dropDuplicates(["doc_id", "text"]))


@keeps_only_result
def _compute_clusters(
    documents: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    by_key = documents.select(document_key(), simhash).groupBy("key", "fingerprint")
    fingerprints = materialize(by_key.agg(count("*").alias("rows")))
    edges = build_spanning_edges(
        fingerprints.select("fingerprint"), radius, bucket_size
    )
    symmetric_edges = expr(
        "inline(array((node, neighbour), (neighbour AS node, node AS neighbour)))"
    )
    components = connected_components(edges.select(symmetric_edges).distinct())
    members = lookup(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    min_key = expr("min((key.doc_id IS NULL, key)).key AS first")
    representatives = (
        members.groupBy("component")
        .agg(min_key, count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup(members, representatives.drop("size"), ["component"]).selectExpr(
        "key",
        "rows",
        "fingerprint",
        "coalesce(first, key).doc_id AS component_id",
        "coalesce(first, key) = key AS is_first",
    )


def build_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return ``(node, neighbour)`` edges that connect all fingerprints within ``radius`` bits."""
    if not 0 <= radius < BITS or bucket_size < 2**radius:
        raise ValueError(
            "radius must be from 0 to 63, and bucket_size at least 2 ** radius"
        )
    pending = fingerprints.selectExpr("fingerprint", "0L AS mask")
    split_buckets = partial(_split_buckets, parts=radius + 1)
    edge_dfs = []
    while True:
        expanded = pending.mapInArrow(
            split_buckets, "fingerprint long, mask long"
        ).distinct()
        bucketed = materialize(expanded).withColumn(
            "bucket", expr("fingerprint & mask")
        )
        bucket_counts = bucketed.groupBy("mask", "bucket").count()
        oversized = LookupTable.of(
            bucket_counts.filter(col("count") > bucket_size).drop("count")
        )
        small_buckets = lookup(bucketed, oversized, ["mask", "bucket"], "left_anti")
        edge_dfs.append(
            small_buckets.repartition("mask", "bucket")
            .sortWithinPartitions("mask", "bucket", "fingerprint")
            .mapInArrow(
                partial(_link_buckets, radius=radius), "node long, neighbour long"
            )
        )
        if not oversized.size:
            return reduce(DataFrame.union, edge_dfs)
        pending = lookup(bucketed, oversized, ["mask", "bucket"], "left_semi")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def _shingle_chunks(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles of a text in chunks of bounded size."""
    words, start, is_short = [], 0, True
    while start < len(text):
        end = WHITESPACE_PATTERN.search(text, start + CHUNK_BYTES).end()
        words = (
            words[max(len(words) - width + 1, 0) :] + text[start:end].lower().split()
        )
        is_short &= len(words) < width
        yield map(b" ".join, zip(*(words[shift:] for shift in range(width))))
        start = end
    if is_short and words:
        yield [b" ".join(words)]


def _split_buckets(batches: Batches, parts: int) -> Batches:
    """Emit each fingerprint ``parts`` times, adding a disjoint set of unused bits to each mask."""
    for batch in batches:
        masks, mask_idx = np.unique(batch["mask"].to_numpy(), return_inverse=True)
        is_used = unpack_bits(masks.view(np.uint64))
        part_ids = np.cumsum(1 - is_used, axis=1) % parts
        extended_masks = np.stack(
            [is_used | (part_ids == part) for part in range(parts)], axis=1
        )
        extended_masks = np.packbits(extended_masks, axis=2, bitorder="little").view(
            "<i8"
        )
        fingerprints = np.repeat(batch["fingerprint"].to_numpy(), parts)
        yield pa.record_batch(
            {"fingerprint": fingerprints, "mask": extended_masks[mask_idx].ravel()}
        )


def _link_buckets(batches: Batches, radius: int) -> Batches:
    """Link each fingerprint to the root of its connected component within its bucket."""
    for block in rebatch_by_group(batches, "mask", "bucket", rows=BLOCK_ROWS):
        fingerprints = block["fingerprint"].to_numpy()
        bucket_ids = np.cumsum(
            group_start_mask(block["mask"].to_numpy(), block["bucket"].to_numpy())
        )
        bucket_ends = np.searchsorted(bucket_ids, bucket_ids, side="right")
        roots = np.arange(len(fingerprints))
        for src, dst in find_pairs_within_radius(
            fingerprints.view(np.uint64), bucket_ends, radius
        ):
            roots = _union_components(roots, src, dst)
        non_root_idx = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {
                "node": fingerprints[non_root_idx],
                "neighbour": fingerprints[roots[non_root_idx]],
            }
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components joined by each edge, using union-find with full path compression."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
