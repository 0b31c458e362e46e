"""Five-stage pipeline that builds a training mix from raw documents.

Quality filtering runs first so that deduplication cannot keep a low-quality document as a cluster's
representative. Decontamination runs before PII replacement, while the text is still unmodified.
Mixing runs last because its target weights must hold for the filtered corpus.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kinrank.llm import recipe
from kinrank.llm.decontamination import drop_contaminated
from kinrank.llm.mixing import mix_sources
from kinrank.llm.pii import replace_pii
from kinrank.llm.quality import drop_low_quality
from kinrank.llm.simhash import drop_near_duplicates
from kinrank.session import get_session
from kinrank.sources.filesystem import require_absent
from kinrank.sources.scratch import keeps_only_result, scratch_scope
from kinrank.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text, no words, or fail a ranker trained on ``labels``."""
    return drop_low_quality(
        docs, recipe.get_training_labels(load_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with ``benchmark``. Null and empty texts are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and recompute ``n_chars`` for modified texts. No rows are dropped."""
    return replace_pii(docs, recipe.get_pii_secret(spark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, indexed by ``copy``, to match the target source weights.

    A null source counts as a separate source, null text has zero size, and duplicate rows are
    sampled together.
    """
    return mix_sources(docs, recipe.get_source_weights(docs), recipe.MIX_CONFIG)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet.

    Every stage accepts an empty table and passes extra columns through unchanged.
    """
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    spark = get_session("kinrank corpus pipeline")
    require_absent(spark, args.output)
    with scratch_scope():
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
