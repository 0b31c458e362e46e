"""Predict which records are likely to be re-identified, to prioritize them for expert review.

The model is a logistic regression on hashed features: dataset, identification, basis of record
and issue flags. Feature hashing keeps the model size fixed regardless of the number of species
and datasets.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kinrank.models.split import HOLD_OUT_YEAR, published_before
from kinrank.sources.scratch import materialize

FEATURE_COLUMNS = ["dataset_id", "basis_of_record", "taxon_rank", "genus", "species"]
NUM_HASHED_FEATURES = 2**16

# Variance of the normal prior on each coefficient, which keeps rare features' weights near zero.
PRIOR_VARIANCE = 0.25


def predict_reidentification(
    occurrences: DataFrame, changes: DataFrame, hold_out_year: int = HOLD_OUT_YEAR
) -> DataFrame:
    """Train on records published before ``hold_out_year``, then score all records.

    Returns:
        ``record_id``, ``revised`` (whether a change revised the species), ``held_out`` (whether
        the record was excluded from training) and the predicted ``risk``.
    """
    records = materialize(
        _with_revised_label(occurrences, changes).select(
            "record_id",
            "revised",
            (~published_before(hold_out_year)).alias("held_out"),
            *FEATURE_COLUMNS,
            "issues",
        )
    )
    # Aggregate identical examples into one weighted row, so each iteration reads far fewer rows.
    training = materialize(
        records.filter("NOT held_out")
        .groupBy(*FEATURE_COLUMNS, "issues", expr("double(revised) AS label"))
        .agg(expr("count(*) AS weight"))
    )
    num_training_records = training.agg(F.sum("weight")).first()[0]
    if not num_training_records:
        return records.selectExpr("record_id", "revised", "held_out", "0.5D AS risk")

    hasher = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    regression = LogisticRegression(
        weightCol="weight",
        family="binomial",
        regParam=1 / (PRIOR_VARIANCE * num_training_records),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = regression.fit(
        hasher.transform(training.withColumn("traits", _feature_tokens()))
    )
    scored = model.transform(
        hasher.transform(records.withColumn("traits", _feature_tokens()))
    )
    risk = vector_to_array("probability")[1]
    return scored.select("record_id", "revised", "held_out", risk.alias("risk"))


def _with_revised_label(occurrences: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``revised``, which is true if any non-delete change gives the record another species.

    Comparing the minimum and maximum is sufficient: if any name differs, one of those two does.
    """
    species_bounds = (
        changes.filter("change_type != 'delete'")
        .groupBy("record_id")
        .agg(
            expr("min(struct(species)) AS least"),
            expr("max(struct(species)) AS greatest"),
        )
    )
    return occurrences.join(
        materialize(species_bounds), "record_id", "left"
    ).withColumn(
        "revised",
        expr(
            "coalesce(least != struct(species) OR greatest != struct(species), false)"
        ),
    )


def _feature_tokens() -> Column:
    tokens_sql = ", ".join(
        f"concat_ws('=', '{column}', {column})" for column in FEATURE_COLUMNS
    )
    return expr(f"concat(array({tokens_sql}), coalesce(issues, array()))")
