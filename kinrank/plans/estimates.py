"""Sketch, sampling and ML queries. Results are approximate, so there is no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from kinrank.jobs.richness import RichnessStore
from kinrank.models import (
    country_suggestions,
    missing_species,
    ranges,
    regions,
    reidentification,
)
from kinrank.operators import contests, estimates, sampling
from kinrank.plans.sightings import species_counts
from kinrank.sources.scratch import scratch_path
from kinrank.sources.tables import load_occurrences, load_table


def approx_species_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate species counts by country and year, with totals, from stored mergeable sketches."""
    store = RichnessStore(spark, scratch_path(spark, "richness"))
    store.add("snapshot", load_occurrences(spark, data_dir))
    return store.estimates()


def approx_range_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of 0.1-degree grid cells occupied by each species and higher taxon."""
    return estimates.estimate_range_sizes(load_occurrences(spark, data_dir))


def approx_frequent_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find species that make up at least 0.5% of the delivered sightings."""
    return estimates.find_frequent_species(
        load_table(spark, data_dir, "sighting_lines")
    )


def approx_sighting_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of sightings per species in each class, as a baseline for rarity."""
    return estimates.estimate_sighting_quantiles(species_counts(spark, data_dir))


def relative_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each relative still ranks first under sampling noise."""
    return contests.estimate_relative_stability(species_counts(spark, data_dir))


def sample_per_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 20 sightings per species, weighted to recover the true counts."""
    return sampling.sample_per_species(load_occurrences(spark, data_dir))


def sampled_relative_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the relatives and the match-rank report on a 10% random sample of the snapshot."""
    return sampling.preview_relatives(load_occurrences(spark, data_dir))


def predict_missing_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the species of records identified only to genus from their location and season."""
    return missing_species.predict_missing_species(load_occurrences(spark, data_dir))


def predict_reidentification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's risk of having its species revised."""
    return reidentification.predict_reidentification(
        load_occurrences(spark, data_dir),
        load_table(spark, data_dir, "occurrence_changes"),
    )


def cluster_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grid cells into eight regions by the families sighted in them."""
    return regions.cluster_regions(load_occurrences(spark, data_dir))


def suggest_species_for_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the 20 unreported species most likely to be reported next in each country."""
    return country_suggestions.suggest_species(load_occurrences(spark, data_dir))


def range_model_from_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rare species' 20 most likely grid cells, pooling data from its relatives."""
    return ranges.predict_ranges(load_occurrences(spark, data_dir))
