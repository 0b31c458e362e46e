"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Each curve projects the vectors onto a few random axes and orders them along a shifted Hilbert
curve (Liao, Lopez and Leutenegger, ICDE 2001). Spark range-partitions each ordering and splits it
into equal-sized *windows*, so dense regions do not cause skew. A query is compared with its own
window and the neighbouring ones, and the candidates from all curves are merged and ranked exactly.

The number of curves needed depends on the data. The search therefore estimates recall against
brute force on a sample of queries, adding curves with a wider radius until the target is met.
"""

import logging
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, row_number, xxhash64

from kinrank.llm.blocks import Batches, split_by_size
from kinrank.llm.hilbert import compute_curve_keys
from kinrank.operators.joins import lookup, salted_join
from kinrank.operators.ranking import SlicedWindow, collect_top_n_per_group
from kinrank.sources.scratch import keeps_only_result, materialize

NEIGHBOUR_SCHEMA = "query long, entry long, score double"
BLOCK_ELEMENTS = 2**18
# Upper bound on the rounding differences between matrix products of different block shapes.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CurveSearchConfig:
    """Configuration for the nearest neighbour search.

    Attributes:
        curves: Number of curves added in each pass.
        window: Number of vectors per window. A query probes ``2 ** pass`` windows on each side.
        recall: Target fraction of true neighbours to find. Set to 0 to run a single pass.
        sample: Maximum number of queries used to estimate recall. Every task gets their vectors.
    """

    curves: int = 16
    window: int = 1024
    recall: float = 0.95
    sample: int = 300
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    query_ids: DataFrame,
    k: int = 5,
    search: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Find the ``k`` nearest other rows of ``vectors`` for each ``vec_id`` in ``query_ids``.

    Rows with a null id are ignored, as are embeddings that are null, empty, all zero, or contain a
    null or non-finite value. Shorter embeddings are zero-padded. Rows are deduplicated by id,
    keeping the lexicographically smallest embedding. Ties are broken by the smaller id.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (cosine similarity as a double).
    """
    valid_vectors = materialize(_filter_valid_vectors(vectors))
    queries = valid_vectors.join(query_ids.select("vec_id"), "vec_id", "left_semi")
    # Duplicate vectors share one index entry. Only their first k + 1 ids can appear in a result.
    entries = materialize(
        collect_top_n_per_group(valid_vectors, ["vector"], "vec_id", k + 1, into="ids")
        .join(
            queries.selectExpr("vector", "true AS is_query").distinct(),
            "vector",
            "left",
        )
        .selectExpr(
            "ids[0] AS entry", "ids", "vector", "is_query IS NOT NULL AS is_query"
        )
    )
    nearest_entries = _search_entries(entries, k + 1, search)
    neighbours = (
        salted_join(nearest_entries, entries.select("entry", "ids"), ["entry"], "inner")
        .selectExpr("query", "score", "explode(ids) AS id")
        .groupBy("query")
        .agg(expr("sort_array(collect_list((-score, id, score))) AS answers"))
        .join(
            entries.filter("is_query").selectExpr("entry AS query", "vector"), "query"
        )
    )
    top_k_expr = f"slice(filter(answers, answer -> answer.id != vec_id), 1, {k})"
    return (
        lookup(queries, neighbours, ["vector"], "inner")
        .selectExpr(
            "vec_id AS query_id", f"posexplode({top_k_expr}) AS (place, answer)"
        )
        .selectExpr(
            "query_id", "place + 1 AS rank", "answer.id AS vec_id", "answer.score"
        )
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
        .filter("vec_id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


@keeps_only_result
def _search_entries(
    entries: DataFrame, keep: int, search: CurveSearchConfig
) -> DataFrame:
    """Return the ``keep`` nearest entries for each query entry, including the query itself."""
    ground_truth = (
        _brute_force_on_sample(entries, keep, search.sample) if search.recall else None
    )
    num_entries, results = entries.count(), None
    for step in count():
        curves = range(step * search.curves, (step + 1) * search.curves)
        reach = 2**step
        candidates = _search_curves(entries, curves, reach, keep, search)
        results = (
            candidates
            if results is None
            else materialize(_top_k_per_query(results.union(candidates), keep))
        )
        if (
            ground_truth is None
            or reach * search.window >= num_entries
            or _estimate_recall(results, ground_truth) >= search.recall
        ):
            return results


def _brute_force_on_sample(
    entries: DataFrame, keep: int, sample_size: int
) -> DataFrame:
    """Compute the number of true neighbours and their minimum score for each sampled query."""
    sampled_queries = (
        entries.filter("is_query")
        .orderBy(xxhash64("entry"))
        .limit(sample_size)
        .toArrow()
    )

    def score_batches(batches: Batches) -> Batches:
        for block in _iter_vector_blocks(batches):
            yield from _find_nearest_candidates(
                sampled_queries, block, keep
            ).to_batches()

    neighbours = _top_k_per_query(
        entries.mapInArrow(score_batches, NEIGHBOUR_SCHEMA), keep
    ).filter("query != entry")
    agg_exprs = expr("count(*) AS wanted"), (F.min("score") - ROUNDING_TOLERANCE).alias(
        "bar"
    )
    return materialize(neighbours.groupBy("query").agg(*agg_exprs))


def _estimate_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    num_hits = (
        results.join(ground_truth, "query")
        .filter("query != entry AND score >= bar")
        .count()
    )
    num_expected = ground_truth.agg(F.sum("wanted")).first()[0]
    recall = num_hits / num_expected if num_expected else 1.0
    logging.getLogger(__name__).info("Recall on the sample of queries: %.3f", recall)
    return recall


@keeps_only_result
def _search_curves(
    entries: DataFrame, curves: range, reach: int, keep: int, search: CurveSearchConfig
) -> DataFrame:
    """Run one pass, sorting only keys and joining vectors to their windows before exploding."""
    assign_keys = partial(_assign_curve_keys, curves=curves, seed=search.seed)
    keys = entries.select("entry", "vector").mapInArrow(
        assign_keys, "curve int, key long, entry long"
    )
    curve_window = SlicedWindow(["curve"], ["key", "entry"])
    windows = (
        curve_window.with_running_sum(curve_window.slice(keys), lit(1), "place")
        .groupBy("entry")
        .agg(
            expr(
                f"collect_list((curve, (place - 1) div {search.window} AS home)) AS windows"
            )
        )
    )
    return _top_k_per_query(
        entries.join(windows, "entry")
        .selectExpr("entry", "vector", "is_query", "inline(windows)")
        .selectExpr("*", f"if(is_query, {reach}, 0) AS reach")
        .selectExpr(
            "*", "explode(sequence(greatest(home - reach, 0), home + reach)) AS window"
        )
        .selectExpr(
            "curve", "window", "entry", "vector", "is_query", "window = home AS is_home"
        )
        .groupBy("curve", "window")
        .applyInArrow(
            lambda group: _find_nearest_candidates(
                group.filter(group["is_query"]), group.filter(group["is_home"]), keep
            ),
            NEIGHBOUR_SCHEMA,
        ),
        keep,
    )


def _top_k_per_query(candidates: DataFrame, keep: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "entry")
    deduplicated = candidates.groupBy("query", "entry").agg(
        F.max("score").alias("score")
    )
    ranked = deduplicated.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(f"rank <= {keep}").drop("rank")


def _iter_vector_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for start, end in split_by_size(
            pc.list_value_length(batch["vector"]).to_numpy(), BLOCK_ELEMENTS
        ):
            yield batch.slice(start, end - start)


def _assign_curve_keys(batches: Batches, curves: range, seed: int) -> Batches:
    for block in _iter_vector_blocks(batches):
        matrix, norms = _to_matrix_and_norms(block["vector"])
        for curve in curves:
            yield pa.record_batch(
                {
                    "curve": np.full(len(block), curve, np.int32),
                    "key": compute_curve_keys(matrix / norms[:, None], curve, seed),
                    "entry": block["entry"],
                }
            )


def _to_matrix_and_norms(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row vectors and norms, scaled exactly by powers of two to keep squares in range."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _find_nearest_candidates(
    queries: pa.Table, candidates: pa.Table, keep: int
) -> pa.Table:
    """Return each query's top candidates, shortlisted by a matrix product and rescored pairwise."""
    left, left_norms = _to_matrix_and_norms(queries["vector"])
    right, right_norms = _to_matrix_and_norms(candidates["vector"])
    left, right = left[:, : right.shape[1]], right[:, : left.shape[1]]
    norms = np.outer(left_norms, right_norms)
    approx_scores = left @ right.T / norms
    cutoff = (
        np.partition(approx_scores, -keep)[:, [-keep]] - ROUNDING_TOLERANCE
        if len(right) > keep
        else -np.inf
    )
    query_idx, candidate_idx = np.nonzero(approx_scores >= cutoff)
    scores = norms[query_idx, candidate_idx]
    for start, end in split_by_size(
        np.full(len(query_idx), left.shape[1]), BLOCK_ELEMENTS
    ):
        products = left[query_idx[start:end]] * right[candidate_idx[start:end]]
        scores[start:end] = products.sum(axis=1) / scores[start:end]
    entry_ids = candidates["entry"].to_numpy()[candidate_idx]
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    top_idx = np.lexsort((entry_ids, -scores, query_idx))[rank < keep]
    query_ids = queries["entry"].take(query_idx[top_idx])
    return pa.table(
        {"query": query_ids, "entry": entry_ids[top_idx], "score": scores[top_idx]}
    )
