"""Test that records are validated against the checklist without shuffling their rank columns."""

from kinrank.operators.checklist import find_checklist_conflicts
from kinrank.taxonomy import PATH
from tests.helpers import assert_same_rows, capture_shuffles
from tests.tables import make_df


def test_record_shuffles_exclude_rank_columns(spark_at_scale):
    checklist = [{"taxon_id": 1, "taxon_rank": "family", "taxon_name": "F"}]
    recorded_names = [
        {"family": "F"},
        {"family": "X"},
        {"family": "X"},
        {"genus": "X"},
        {"family": ""},
    ]
    rows = (
        {"record_id": i, "taxon_id": 1, **names}
        for i, names in enumerate(recorded_names)
    )
    taxa = make_df(spark_at_scale, "taxa", checklist)
    occurrences = make_df(spark_at_scale, "occurrences", rows)
    conflicts_df, shuffles = capture_shuffles(
        lambda: find_checklist_conflicts(taxa, occurrences)
    )
    expected = [
        (i, 1, "family", name, "F") for i, name in [(1, "X"), (2, "X"), (4, "")]
    ]
    assert_same_rows(conflicts_df.collect(), expected)
    record_shuffle_cols = set().union(
        *(columns for columns in shuffles if "record_id" in columns)
    )
    assert record_shuffle_cols and not record_shuffle_cols & set(PATH)
