"""Benchmark decontamination: detect training documents that contain benchmark text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, sort_array

from kinrank.llm.documents import join_by_document_key, drop_by_document_key
from kinrank.llm.postings import PositionalIndex
from kinrank.llm.spans import with_previous_max_end
from kinrank.llm.words import tokenize_column
from kinrank.sources.scratch import keeps_only_result

WINDOW_WORDS = 13


def build_benchmark_windows(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Split each item into sliding windows of ``window`` words, as phrases keyed by ``item_id``.

    An item shorter than the window produces one phrase, and an item with no words produces none.
    """
    starts_expr = f"sequence(1, greatest(size(words) - {window - 1}, 1))"
    windows_expr = f"transform({starts_expr}, start -> slice(words, start, {window}))"
    items = benchmark.select("item_id", tokenize_column("text").alias("words")).filter(
        "size(words) > 0"
    )
    return items.selectExpr("item_id AS phrase_id", f"explode({windows_expr}) AS terms")


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    words_per_hit: int = 20,
) -> DataFrame:
    """Measure how much of each indexed document is covered by benchmark windows.

    Duplicate items count once. Items with a null id count towards ``n_hit`` but are omitted from
    ``item_ids``.

    Returns:
        One row per distinct ``key``, with ``n_words``, ``n_hit`` (words covered by any matching
        window), ``item_ids`` (sorted ids of the matching items) and ``contaminated`` (at least
        one word in ``words_per_hit`` is covered).
    """
    matches = index.search(build_benchmark_windows(benchmark, window), slop)
    n_hit = expr("sum(greatest(end - greatest(start, reach), 0)) AS n_hit")
    item_ids = sort_array(collect_set("phrase_id")).alias("item_ids")
    hits = with_previous_max_end(matches).groupBy("key").agg(n_hit, item_ids)
    document_stats = index.document_lengths().distinct().join(hits, "key", "left")
    return document_stats.selectExpr(
        "key",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        f"coalesce({words_per_hit} * n_hit >= n_words, false) AS contaminated",
    )


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Add the columns of :func:`measure_contamination` to the documents, using a temporary index.

    Null and empty texts have no words and are not contaminated. Duplicate rows get the same values.
    """
    return join_by_document_key(
        documents, _index_and_measure(documents, benchmark, **options)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag, leaving the columns unchanged."""
    return drop_by_document_key(
        documents,
        _index_and_measure(documents, benchmark, **options).filter("contaminated"),
    )


@keeps_only_result
def _index_and_measure(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    return measure_contamination(PositionalIndex.build(documents), benchmark, **options)
