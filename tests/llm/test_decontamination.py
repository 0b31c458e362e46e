"""Test the positional index and contamination detection against a brute-force scan."""

import hashlib
import random
import re

import pyarrow as pa

from kinrank.llm import queries
from kinrank.llm.decontamination import mark_contamination
from kinrank.llm.postings import PositionalIndex
from tests.helpers import assert_same_rows, data_dir, fetch
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    table,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        if tokens := tokenize(text):
            for start in range(max(len(tokens) - 12, 1)):
                ngram_index.setdefault(tokens[start : start + 13], set()).add(item_id)
    results = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tokens[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        results.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(matched_ids),
                is_contaminated,
            )
        )
    return results


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def make_phrases_df(spark, rows):
    return table(spark, rows, phrase_id=pa.int64(), terms=pa.list_(pa.string()))


def collect_matches(matches) -> list[tuple]:
    return sorted(
        map(tuple, matches.select("phrase_id", "key.doc_id", "start", "end").collect())
    )


def test_handles_edge_case_documents_and_benchmark_items(spark_at_scale):
    item_words = make_prose(1, 30).split()
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (2, "Short item"),
        (3, None),
        (4, "?!"),
        (None, make_prose(9007, 15)),
        (5, " ".join(make_prose(9005, 60_000).split()[-14:])),
    ]
    rows = make_edge_case_rows() + [
        (1, " -- ".join(item_words[3:20])),
        (2, " ".join(item_words[:12])),
        (3, " ".join(item_words[12:24])),
        (4, "SHORT,item " + make_prose(4, 38)),
        (5, "short item " + make_prose(5, 39)),
        (6, "shorter item short"),
    ]
    corpus = with_conflicting_columns(
        make_documents_df(spark_at_scale, rows), "term", "n_hit", "segment"
    )
    actual = mark_contamination(
        corpus,
        with_conflicting_columns(make_benchmark_df(spark_at_scale, items), "words"),
    )
    expected = brute_force(rows, items)
    assert {row[0] for row in expected if row[-1]} == {1, 4, 9007}
    assert_same_rows(actual.select(RESULT_COLUMNS).collect(), expected)


def test_finds_phrases_of_frequent_terms_with_many_segments_and_blocks(spark):
    rng = random.Random(1)
    texts = [rng.choices("abc", k=rng.randint(0, 40)) for _ in range(60)]
    phrases = [(n, rng.choices("aabbcd", k=rng.randint(1, 6))) for n in range(40)]
    corpus = make_documents_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    index = PositionalIndex.build(corpus, segment_bytes=100)
    assert collect_matches(
        index.search(make_phrases_df(spark, phrases), phrases_per_block=10)
    ) == [
        (phrase_id, doc_id, start, start + len(terms))
        for phrase_id, terms in phrases
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if text[start : start + len(terms)] == terms
    ]


def test_proximity_search_on_persisted_index(spark, tmp_path):
    texts = [
        "the red fox",
        "the very red fox",
        "the a b c red fox",
        "red the red",
        "fox the",
    ]
    PositionalIndex.build(
        make_documents_df(spark, list(enumerate(texts))).coalesce(1),
        f"{tmp_path}/index",
    )
    index = PositionalIndex.load(spark, f"{tmp_path}/index")
    phrases = make_phrases_df(spark, [(7, ["the", "red", "fox"])])
    assert collect_matches(index.search(phrases)) == [(7, 0, 0, 3)]
    assert collect_matches(index.search(phrases, slop=1)) == [
        (7, 0, 0, 3),
        (7, 1, 0, 4),
    ]


def test_repeated_terms_must_match_distinct_positions(spark):
    texts = ["very good", "very very good", "very and very good"]
    index = PositionalIndex.build(make_documents_df(spark, list(enumerate(texts))))
    phrases = make_phrases_df(
        spark, [(7, ["very", "very", "good"]), (8, ["very", "very"])]
    )
    expected = [(7, 1, 0, 3), (7, 2, 0, 4), (8, 1, 0, 2), (8, 2, 0, 3)]
    assert collect_matches(index.search(phrases, slop=1)) == expected


def test_handles_empty_tables(spark):
    assert (
        mark_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    actual = mark_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert actual.select(RESULT_COLUMNS).collect() == [(1, 2, 0, [], False)]


def test_contamination_report_on_sample_corpus(spark):
    folder = data_dir("sf0.01")
    rows = fetch(folder, "SELECT doc_id, text FROM documents")
    items = fetch(folder, "SELECT item_id, text FROM benchmark")

    def hash_item_ids(item_ids: list[int]) -> str:
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    expected = [
        (*id_and_counts, len(item_ids), hash_item_ids(item_ids), is_contaminated)
        for *id_and_counts, item_ids, is_contaminated in brute_force(rows, items)
    ]
    assert_same_rows(queries.benchmark_contamination(spark, folder).collect(), expected)
