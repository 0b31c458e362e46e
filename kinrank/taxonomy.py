"""Taxonomy data model: each record belongs to one root-to-leaf *path* of a fixed-depth tree.

A taxon is identified by its full *lineage*, the names from the root down to the taxon, because
the same name can occur under different parents. Paths with the same leaf name are *namesakes*.
"""

from dataclasses import dataclass

RANKS = ["kingdom", "phylum", "tax_class", "tax_order", "family", "genus"]
PATH = [*RANKS, "species"]
PATH_SCHEMA = ", ".join(f"{column} string" for column in PATH)

# External names of the PATH columns, used in published snapshots, result labels and reports.
RANK_LABELS = ["kingdom", "phylum", "class", "order", "family", "genus", "species"]

# Placeholder rank used in reports for species that have no relative.
NO_RANK = "None"


@dataclass(frozen=True)
class Hierarchy:
    """The columns that define a classification hierarchy.

    Attributes:
        levels: The grouping columns, broadest first.
        labels: The output label for each level.
        leaf: The column that names the items being classified.
    """

    levels: tuple[str, ...]
    labels: tuple[str, ...]
    leaf: str

    def __post_init__(self) -> None:
        if not self.levels or len(self.levels) != len(self.labels):
            raise ValueError(
                "A hierarchy needs at least one level, and one label for each"
            )

    @property
    def path(self) -> list[str]:
        return [*self.levels, self.leaf]

    def one_level_up(self) -> "Hierarchy":
        """Return the hierarchy rolled up so that its deepest grouping level is the leaf."""
        return Hierarchy(self.levels[:-1], self.labels[:-1], self.levels[-1])


TAXONOMY = Hierarchy(tuple(RANKS), tuple(RANK_LABELS[:-1]), "species")
