"""Operations on document spans: zero-based, half-open intervals ``[start, end)``."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, expr, sort_array, struct


def with_previous_max_end(spans: DataFrame) -> DataFrame:
    """Add ``reach``: the maximum ``end`` of the document's preceding spans, or null if none."""
    preceding_window = _span_order_window().rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("reach", F.max("end").over(preceding_window))


def merge_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per ``key``."""
    group_start = expr("if(reach IS NULL OR start > reach, start, NULL)")
    return (
        with_previous_max_end(spans)
        .withColumn("start", F.max(group_start).over(_span_order_window()))
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias(output_col))
    )


def _span_order_window():
    return Window.partitionBy("key").orderBy("start", "end")


def splice(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from binary text, inserting their ``replacement`` if any."""
    return arrow_udf(_splice_batch, "binary")(text, spans)


def _splice_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    edited = (
        _splice(text.as_py(), text_spans.as_py() or [])
        for text, text_spans in zip(texts, spans)
    )
    return pa.array(edited, pa.binary(), size=len(texts))


def _splice(text: bytes, spans: list[dict]) -> bytes:
    parts, position = [], 0
    for span in spans:
        parts += text[position : span["start"]], span.get("replacement", "").encode()
        position = span["end"]
    return b"".join([*parts, text[position:]])
