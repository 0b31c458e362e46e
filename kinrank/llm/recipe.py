"""Configuration shared by the predefined reports and the corpus pipeline."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from kinrank.llm.mixing import MixConfig, assign_cyclic_weights
from kinrank.llm.url_filter import UrlRule

URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

MIX_CONFIG = MixConfig(total_share=1.5, max_copies=2)
WEIGHT_CYCLE = (5, 2, 1)

PII_SECRET_CONF_KEY = "spark.kinrank.pii.secret"
PUBLIC_DEMO_KEY = "for trial runs only"


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def get_training_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(~is_held_out())


def get_source_weights(documents: DataFrame) -> DataFrame:
    return assign_cyclic_weights(documents, WEIGHT_CYCLE)


def get_pii_secret(spark: SparkSession) -> bytes:
    """Return the PII surrogate key. Anyone who has it can verify guesses of the original values."""
    secret = spark.conf.get(PII_SECRET_CONF_KEY, None)
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is unset; using a public key", PII_SECRET_CONF_KEY
        )
    return (secret or PUBLIC_DEMO_KEY).encode()
