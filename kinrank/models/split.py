"""Time-based train/test split shared by the models: train on earlier data, evaluate on later."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOLD_OUT_YEAR = 2024


def published_before(year: int) -> Column:
    """Return a predicate for records published before ``year``.

    Compares the timestamp directly so that the filter is pushed down to the Parquet scan.
    """
    return expr(f"published_at < TIMESTAMP_NTZ '{year:04d}-01-01'")
