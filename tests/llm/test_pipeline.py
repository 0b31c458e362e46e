"""Tests for the corpus pipeline: per stage on synthetic cases, end to end on the sample corpus."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, length, lit, when

import corpus_pipeline
from kinrank.sources.scratch import materialize
from tests.helpers import data_dir, fetch
from tests.llm.corpus import (
    make_documents_df,
    make_low_quality_text,
    make_edge_case_rows,
    make_prose,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEM = make_prose(7000, 30)
# Synthetic address, not real PII.
EMAIL_ADDRESS = "jo.doe@example.com"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n % 7 > 0)) for n in range(140)]
    labels = table(spark, labels, doc_id=pa.int64(), quality=pa.int32())
    labels.write.parquet(f"{input_dir}/labels.parquet")
    benchmark_df = table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    )
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def make_corpus_df(spark, rows):
    source = when(col("doc_id") % 3 > 0, concat(lit("source "), col("doc_id") % 3))
    columns = {"source": source, "n_chars": length("text").cast("long")}
    return with_conflicting_columns(
        make_documents_df(spark, rows).withColumns(columns), "score", "fingerprint"
    )


def test_each_stage_affects_only_its_target_rows(spark, folder):
    rows = [
        (n, make_prose(n, 60 + n) if n % 7 else make_low_quality_text(n, 60 + n))
        for n in range(200)
    ] + make_edge_case_rows()
    rows += [
        (300, make_prose(1, 61)),
        (301, make_prose(9005, 60_000) + " The end."),
        (302, f"{make_prose(302, 100)} {BENCHMARK_ITEM}"),
        (303, f"{make_prose(303, 150)} {EMAIL_ADDRESS} {make_prose(304, 150)}"),
    ]
    corpus_df = make_corpus_df(spark, rows)
    input_dtypes, outputs = corpus_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        corpus_df = materialize(stage(spark, corpus_df, folder))
        assert corpus_df.dtypes == input_dtypes + [("copy", "int")] * (name == "mixing")
        outputs[name] = corpus_df.collect()

    ids = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in outputs.items()
    }
    assert set(ids["quality"]) & set(range(200)) == {n for n in range(200) if n % 7}
    assert set(ids["quality"]).isdisjoint({9001, 9002, 9003})
    assert set(ids["quality"]) - set(ids["near_duplicates"]) == {300, 9005}
    assert (ids["quality"].count(9007), ids["near_duplicates"].count(9007)) == (2, 1)
    assert set(ids["near_duplicates"]) - set(ids["decontamination"]) == {302}
    changed_rows = [
        row for row in outputs["pii"] if row not in outputs["decontamination"]
    ]
    assert [(row.doc_id, EMAIL_ADDRESS in row.text) for row in changed_rows] == [
        (303, False)
    ]
    assert len(outputs["pii"]) == len(outputs["decontamination"])
    word_counts = {
        name: sum(len(row.text.split()) for row in outputs[name])
        for name in ("pii", "mixing")
    }
    assert word_counts["pii"] < word_counts["mixing"] <= 2 * word_counts["pii"]
    assert all(
        row.n_chars == len(row.text) and row.key == "mine" for row in outputs["mixing"]
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, "")]], ids=["no rows", "no texts"]
)
def test_each_stage_handles_input_without_text(spark, folder, rows):
    corpus_df = make_corpus_df(spark, rows)
    row_counts = [
        stage(spark, corpus_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == ([0, 1, 2, 2, 0] if rows else [0] * 5)


def test_end_to_end_on_sample_corpus(spark):
    mixed_rows = corpus_pipeline.run(spark, data_dir("sf0.01")).collect()
    texts = {row.doc_id: row.text for row in mixed_rows}
    low_quality_ids = {
        doc_id
        for (doc_id,) in fetch(
            data_dir("sf0.01"), "SELECT doc_id FROM labels WHERE quality = 0"
        )
    }
    assert len(mixed_rows) > len(texts) == len(set(texts.values())) > 500
    assert len(low_quality_ids & texts.keys()) <= len(low_quality_ids) / 20
