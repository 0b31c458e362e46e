"""Small test tables. All names, records and malformed lines are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from kinrank.taxonomy import PATH, RANK_LABELS

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_RANKS = dict.fromkeys(PATH, _TEXT)

SCHEMAS = {
    "occurrences": {
        "record_id": _ID,
        "dataset_id": _ID,
        **_RANKS,
        "taxon_id": _ID,
        "taxon_rank": _TEXT,
        "country_code": _TEXT,
        "latitude": pa.float64(),
        "longitude": pa.float64(),
        "event_time": _TIME,
        "occurrence_status": _TEXT,
        "basis_of_record": _TEXT,
        "issues": pa.list_(_TEXT),
        "published_at": _TIME,
    },
    "occurrence_changes": {
        "change_id": _ID,
        "record_id": _ID,
        "change_type": _TEXT,
        **_RANKS,
        "changed_at": _TIME,
        "received_at": _TIME,
    },
    "sighting_lines": {"line_id": _ID, "file_name": _TEXT, "line_text": _TEXT},
    "archive_lines": {
        "line_id": _ID,
        "run_no": pa.int32(),
        "file_name": _TEXT,
        "line_text": _TEXT,
    },
    "taxa": {
        "taxon_id": _ID,
        "parent_id": _ID,
        "accepted_id": _ID,
        "taxon_rank": _TEXT,
        "taxon_name": _TEXT,
    },
    "datasets": {"dataset_id": _ID, "title": _TEXT, "publisher": _TEXT},
    "part": {"p_partkey": _ID, "p_brand": _TEXT, "p_type": _TEXT, "p_size": pa.int32()},
    "lineitem": {"l_partkey": _ID},
    "counts": {**_RANKS, "sightings": _ID},
}

EDGE_CASE_NAMES = [
    "",
    " ",
    "NA",
    "null",
    "None",
    "A - B",
    'say "x"',
    '"',
    "a,b",
    "back\\",
    "#hash",
    "tab\there",
    "line\nbreak",
    "cr\rlf\r\n",
    "100%",
    "Abies alba",
    "abies  ALBA ",
    "Abies\N{NO-BREAK SPACE}alba",
    "Abies alb",
    "Abies albaa",
    "Abies alb\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Abies albe\N{COMBINING ACUTE ACCENT}",
    "Abies alb\N{MUSHROOM}",
    "Abies alb\N{FULLWIDTH LATIN SMALL LETTER A}",
    "Abies abla",
    "long " * 300,
]


def path(text: str) -> dict[str, str | None]:
    """Parse seven space-separated names into rank columns, treating ``-`` as null."""
    return {
        rank: None if name == "-" else name
        for rank, name in zip(PATH, text.split(" ", 6))
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted columns with null."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    table = make_arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write every source table as Parquet. Tables with no rows given are written empty."""
    for name in SCHEMAS.keys() - {"counts"}:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows with nulls, ties, homonyms, cycles, special characters and skewed keys.

    Hot keys account for about a third of the rows.
    """
    rng = random.Random(seed)
    paths = _make_edge_case_paths(rng)

    def pick_path() -> dict:
        ranks = rng.choice(paths[: rng.choice([1, 12, len(paths)])])
        return {
            rank: None if rng.random() < 0.025 else name for rank, name in ranks.items()
        }

    def pick_timestamp(start: datetime, hours: int) -> datetime:
        return start + timedelta(hours=rng.randrange(hours))

    def pick_coordinates() -> dict:
        latitude, longitude = rng.choice(
            [(54.0, 10.0)] * 6
            + [
                (54.15, 10.1),
                (-0.0005, 179.9995),
                (0.0, -180.0),
                (89.99, 5.0),
                (89.99, -170.0),
            ]
        )
        if rng.random() < 0.1:
            edge_values = [None, 0.0, 91.0, float("nan"), -999.0]
            return {
                "latitude": rng.choice(edge_values),
                "longitude": rng.choice(edge_values),
            }
        lat_offset, lon_offset = (rng.randrange(5) * 0.0005 for _ in range(2))
        return {"latitude": latitude + lat_offset, "longitude": longitude + lon_offset}

    def make_occurrence(record_id: int) -> dict:
        published = pick_timestamp(
            datetime(rng.choice([2019, 2022, 2023, 2023]), 12, 31, 22), 4
        )
        return {
            "record_id": record_id,
            "dataset_id": rng.choice([1, 1, 2, 3, 9]),
            **pick_path(),
            "taxon_id": rng.choice([None, 999, 50, *rng.sample(range(120), 6)]),
            "country_code": rng.choice([None, "", "ZZ", "XA", "XA", "XB"]),
            **pick_coordinates(),
            "event_time": rng.choice(
                [None, datetime(1905, 1, 1), published - timedelta(days=30)]
            ),
            "occurrence_status": rng.choice([None, "ABSENT", "PRESENT", "PRESENT"]),
            "issues": rng.choice([None, [], [None], ["doubtful", "doubtful"]]),
            "published_at": published,
        }

    def make_change(change_id: int) -> dict:
        changed_at = pick_timestamp(datetime(2025, 1, 1), 100)
        return {
            "change_id": change_id,
            "record_id": 7 if rng.random() < 0.4 else rng.randrange(-30, 60),
            "change_type": rng.choice(
                ["insert", "update", "update", "delete", "DELETE"]
            ),
            **pick_path(),
            "changed_at": changed_at,
            "received_at": pick_timestamp(changed_at, rng.choice([1, 1, 90])),
        }

    def make_sighting_line(line_id: int) -> dict:
        line = "\t".join(name or "" for name in pick_path().values())
        line = line.replace("\r", "").replace("\n", "")
        header = "\t".join(RANK_LABELS)
        corrupted = [
            "",
            "\t\t",
            line[:9],
            line + "\t",
            line + "\t\t",
            line + "\textra",
            header,
        ]
        return {
            "line_id": line_id,
            "file_name": rng.choice(["a.tsv", "a.tsv", "_b [1]/c%.tsv", "", "007"]),
            "line_text": rng.choice(corrupted) if rng.random() < 0.2 else line,
        }

    def make_archive_line(line_id: int) -> dict:
        labels = [
            "",
            "",
            "genus - G",
            "genus - ",
            "order - A - B",
            "None - None",
            " - ",
            "broken",
        ]
        fields = [
            rng.choice(["", "a", "a ", "NA", *(f"s{i}" for i in range(25))]),
            rng.choice(["", "b", "c", '"q"']),
            rng.choice(labels),
            rng.choice(
                ["0", "-3", "012", "", " 1", "1.0", "9" * 19, "\N{BENGALI DIGIT ONE}"]
            ),
            "extra",
        ]
        return {
            "line_id": line_id,
            "run_no": rng.choice([-1, 2, 2, 10]),
            "file_name": rng.choice(
                ["part-00000"] * 5 + ["part-", "copy-of-part-0", "Part-1"]
            ),
            "line_text": "\t".join(fields[: rng.choice([4] * 9 + [0, 3, 5])]),
        }

    def make_taxon(taxon_id: int) -> dict:
        parent_overrides = {
            0: None,
            1: None,
            100: 101,
            101: 102,
            102: 100,
            103: 103,
            104: 999,
        }
        parent_id = rng.choice(
            [taxon_id - 1, taxon_id - 1, 2, rng.randrange(taxon_id + 1)]
        )
        accepted_ids = [taxon_id + 1] * 5 + [taxon_id, taxon_id - 1, 999]
        return {
            "taxon_id": taxon_id,
            "parent_id": parent_overrides.get(taxon_id, min(parent_id, taxon_id - 1)),
            "accepted_id": rng.choice([None] * 9 + accepted_ids),
            "taxon_rank": rng.choice(
                [*RANK_LABELS, "clade", "Genus", *["species"] * 5]
            ),
            "taxon_name": rng.choice(
                [name for name in pick_path().values() if name is not None]
            ),
        }

    def make_part(key: int) -> dict:
        return {
            "p_partkey": key,
            "p_brand": rng.choice([None, "A", "A", "A", "B", f"solo {key}"]),
            "p_type": rng.choice([None, "tin", "tin", "tin", "", f"solo {key}"]),
            "p_size": rng.choice([None, 1, 1, 2, 10]),
        }

    changes = [make_change(change_id) for change_id in range(200)]
    return {
        "occurrences": [
            make_occurrence(record_id) for record_id in rng.sample(range(900), 900)
        ],
        "occurrence_changes": changes + rng.choices(changes, k=40),
        "sighting_lines": [make_sighting_line(line_id) for line_id in range(400)],
        "archive_lines": [make_archive_line(line_id) for line_id in range(300)],
        "taxa": [make_taxon(taxon_id) for taxon_id in range(120)],
        "datasets": [{"dataset_id": i, "title": "Same title"} for i in range(5)],
        "part": [make_part(key) for key in range(80)],
        "lineitem": [{"l_partkey": rng.choice([None, *range(85)])} for _ in range(200)],
    }


def _make_edge_case_paths(rng: random.Random) -> list[dict]:
    """Build an unbalanced tree: each path branches off an earlier one, using a small name pool."""
    paths = [
        {**path("K P C O F G -"), "species": name}
        for name in ["Abies alba", *EDGE_CASE_NAMES]
    ]
    for _ in range(90):
        depth = rng.randrange(len(PATH))
        name_pool = rng.choice([["a", "b", "c", "d"]] * 3 + [EDGE_CASE_NAMES])
        paths.append(
            {
                **rng.choice(paths),
                **{rank: rng.choice(name_pool) for rank in PATH[depth:]},
            }
        )
    hot_path, *other_paths = paths
    return [hot_path, *rng.sample(other_paths, len(other_paths))]
