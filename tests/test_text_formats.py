"""Byte-level tests for the text formats, using synthetic edge-case names and malformed lines."""

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from kinrank.operators.results import format_result_fields
from kinrank.sources import textfiles
from kinrank.taxonomy import PATH
from tests.helpers import assert_same_rows, read_part_files
from tests.tables import EDGE_CASE_NAMES, make_df

SPECIAL_CHAR_NAMES = [
    *EDGE_CASE_NAMES,
    '""',
    '"a"',
    "\r",
    "\n",
    "\r\n",
    '\\"',
    "\x00",
    "\x85",
    " ",
    " x ",
]
SPECIAL_CHAR_PATHS = [
    *(dict.fromkeys(PATH, name) for name in SPECIAL_CHAR_NAMES),
    *(
        {**dict.fromkeys(PATH, "x"), rank: name}
        for name in SPECIAL_CHAR_NAMES
        for rank in PATH
    ),
]


def make_matches_df(spark, *rows):
    schema = "species string, relative_species string, shared_rank string, shared_taxon string"
    return spark.createDataFrame(rows, f"{schema}, relative_sightings bigint").coalesce(
        1
    )


def test_write_sightings_matches_pandas_output(spark, tmp_path):
    textfiles.write_sightings(
        make_df(spark, "counts", SPECIAL_CHAR_PATHS).coalesce(1), f"{tmp_path}/out"
    )
    expected = pd.DataFrame(SPECIAL_CHAR_PATHS).to_csv(
        sep="\t", header=False, index=False, lineterminator="\n"
    )
    assert read_part_files(tmp_path / "out") == expected


def test_sightings_round_trip(spark, tmp_path):
    textfiles.write_sightings(
        make_df(spark, "counts", SPECIAL_CHAR_PATHS), f"{tmp_path}/out"
    )
    assert_same_rows(
        textfiles.read_quoted_sightings(spark, f"{tmp_path}/out").collect(),
        (row.values() for row in SPECIAL_CHAR_PATHS),
    )


def test_read_sightings_classifies_malformed_lines(spark, tmp_path):
    expected = {
        "K\tP\tC\tO\tF\tG\ts": (7, None, "P", "s"),
        "K\t\tC\tO\tF\tG\t s \t\t": (7, None, "", " s "),
        'K\tNA\tC\tO\tF\tG\t"s"': (7, None, "NA", '"s"'),
        "": (0, "blank", None, None),
        "\t\t\t\t\t\t": (0, "blank", None, None),
        " ": (1, "too_few", None, None),
        "K\tP\tC\tO\tF\tG\t": (6, "too_few", None, None),
        "K\tP\tC\tO\tF\tG\ts\t\tx": (9, "too_many", None, None),
    }
    (tmp_path / "day 1.tsv").write_text("\r\n".join(expected))
    rows = textfiles.read_sightings(spark, str(tmp_path)).collect()
    assert {row.file_name for row in rows} == {"day 1.tsv"}
    assert {
        row.line_text: (row.field_count, row.problem, row.phylum, row.species)
        for row in rows
    } == expected


def test_results_and_reports_match_expected_formats(spark, tmp_path):
    rows = [("d", "a", "order", "Incertae - sedis", 5), ("k", None, None, None, 0)]
    relatives_df = make_matches_df(spark, *rows)
    textfiles.write_relatives(relatives_df, f"{tmp_path}/results")
    textfiles.write_rank_counts(
        format_result_fields(relatives_df), f"{tmp_path}/counts"
    )
    textfiles.write_unmatched(
        format_result_fields(relatives_df), f"{tmp_path}/unmatched"
    )

    assert (
        read_part_files(tmp_path / "results")
        == "d\ta\torder - Incertae - sedis\t5\nk\t\t\t0\n"
    )
    assert sorted(read_part_files(tmp_path / "counts").splitlines()) == [
        "(None,1)",
        "(order,1)",
    ]
    assert read_part_files(tmp_path / "unmatched") == "List(k, , , 0)\n"
    reloaded_df = textfiles.read_relatives(spark, f"{tmp_path}/results")
    assert_same_rows(reloaded_df.select(relatives_df.columns).collect(), rows)


def test_write_relatives_rejects_embedded_newline(spark, tmp_path):
    with pytest.raises((PySparkException, Py4JJavaError), match="tab or line break"):
        textfiles.write_relatives(
            make_matches_df(spark, ("a\nb", None, None, None, 0)), f"{tmp_path}/out"
        )


def test_bom_prefixed_names_round_trip_on_write_and_overwrite(spark, tmp_path):
    bom_rows = [
        dict.fromkeys(PATH, name) for name in ("\ufeffa", "\ufeff\ufeffb", "\ufeff")
    ]
    for df in (
        make_df(spark, "counts", bom_rows).coalesce(1),
        make_df(spark, "counts", bom_rows),
    ):
        textfiles.write_sightings(df, f"{tmp_path}/out")
        for reader in (textfiles.read_quoted_sightings, textfiles.read_sightings):
            actual = reader(spark, f"{tmp_path}/out").select(PATH).collect()
            assert_same_rows(actual, (row.values() for row in bom_rows))


def test_restore_files_preserves_numeric_file_names_and_bom_prefixed_lines(
    spark, tmp_path
):
    lines = [
        (name, text)
        for name in ("007", "1.50")
        for text in ("\ufeffa", "b", "\ufeff", "")
    ]
    rows = ({"file_name": name, "line_text": text} for name, text in lines)
    textfiles.restore_files(
        make_df(spark, "sighting_lines", rows).coalesce(1), f"{tmp_path}/out"
    )
    assert_same_rows(textfiles.read_lines(spark, f"{tmp_path}/out").collect(), lines)
