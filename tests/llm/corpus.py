"""Small synthetic document tables for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ñe ör ät".split()
FUNCTION_WORDS = "the of and to in a is that for it".split()


def make_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, determined by the seed."""
    rng = random.Random(seed)
    words = []
    while len(words) < num_words:
        sentence = [
            (
                rng.choice(FUNCTION_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
            )
            for _ in range(rng.randint(4, 18))
        ]
        words += (" ".join(sentence).capitalize() + ".").split()
    return " ".join(words[:num_words])


def make_low_quality_text(seed: int, num_words: int) -> str:
    """Generate text with one of four quality defects, selected by the seed."""
    words = make_prose(seed, num_words).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        "$$$ ".join(words),
        " ".join(word for word in words[::20] for _ in range(20)),
    ][seed % 4]


def table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty and very long texts, null ids, and duplicate ids and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "x"),
        (9005, make_prose(9005, 60_000)),
        (9006, "\x00日本語 😀 İß " + make_prose(9006, 90)),
        (9007, make_prose(9007, 100)),
        (9007, make_prose(9007, 100)),
        (9008, make_prose(1, 100)[::-1]),
        (9008, make_prose(2, 100)[::-1]),
        (None, make_prose(9009, 100)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with operators' internal names, plus a map with a dotted name."""
    common_names = ["key", "start", "end", "count", "size"]
    with_conflicts = df.withColumns(
        {name: lit("mine") for name in [*common_names, *extra_names]}
    )
    return with_conflicts.withColumn("odd.name", create_map(lit(1), lit(2)))
