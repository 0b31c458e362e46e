"""Closest-relative analytics for classified wildlife sightings, on Apache Spark."""

from kinrank.operators.relatives import Rule, closest_relative, top_relatives
from kinrank.operators.sightings import species_counts
from kinrank.sources.tables import scan_occurrences
from kinrank.taxonomy import PATH, RANKS, TAXONOMY, Hierarchy

__all__ = [
    "PATH",
    "RANKS",
    "TAXONOMY",
    "Hierarchy",
    "Rule",
    "closest_relative",
    "scan_occurrences",
    "species_counts",
    "top_relatives",
]
