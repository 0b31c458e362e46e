"""A positional inverted index, with phrase and proximity search.

The corpus is indexed in *segments* of a few megabytes of whole documents. This bounds the length
of posting lists even for the most frequent term, and lets each segment be searched independently.
The index is an ordinary table with one row per segment and term:

- ``positions`` holds the word offsets of the term's occurrences within the segment.
- The empty term is a sentinel whose row lists the segment's ``documents``; its ``positions`` are
  the start offset of each document, followed by the end offset of the last.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from kinrank.llm.blocks import (
    Batches,
    split_by_size,
    list_array,
    range_indices,
    concat_ranges,
    iter_text_blocks,
)
from kinrank.llm.documents import select_keyed_texts, column_sql_type
from kinrank.llm.words import tokenize_texts
from kinrank.operators.joins import lookup
from kinrank.sources.scratch import materialize

SEGMENT_BYTES = 8 * 2**20
PHRASES_PER_BLOCK = 100_000
CANDIDATES_PER_STEP = 2**20

BOUNDS_TERM = b""


@dataclass(frozen=True)
class PositionalIndex:
    """Posting lists for all terms in a corpus. Null and empty texts are indexed with zero words."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index documents without a shuffle, writing to a new ``path`` or to scratch storage."""
        texts = select_keyed_texts(documents)
        schema = (
            "segment long, term binary, frequency int, positions array<int>, "
            f"documents array<{column_sql_type(texts, 'key')}>"
        )
        postings = texts.mapInArrow(
            partial(_index_segments, segment_bytes=segment_bytes), schema
        )
        if path is None:
            return cls(materialize(postings))
        postings.write.parquet(path)
        return cls.load(documents.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    def document_lengths(self) -> DataFrame:
        """Return the ``key`` and ``n_words`` of every indexed row."""
        lengths_expr = "transform(documents, (key, i) -> (key, bigint(positions[i + 1] - positions[i])))"
        doc_bounds = self.postings.filter(col("term") == BOUNDS_TERM)
        return doc_bounds.select(inline(expr(lengths_expr))).toDF("key", "n_words")

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Find all occurrences of each phrase. Matches never cross document boundaries.

        A phrase is routed only to segments that contain its rarest term. That term's postings are
        then intersected with those of the other terms, rarest first, each shifted by its offset.

        Args:
            phrases: A ``phrase_id``, which needn't be unique, and ``terms``, an array of words.
            slop: Maximum distance, in words, of each term from its expected position relative to
                the rarest term. 0 matches exact phrases. A term repeated in the phrase must
                occur as many times, in order.
            phrases_per_block: Approximate maximum number of phrases a task holds at a time.

        Returns:
            ``phrase_id``, the document's ``key``, and the ``start`` and ``end`` word offsets.
        """
        phrases = _assign_phrase_blocks(phrases, phrases_per_block)
        phrase_terms = phrases.selectExpr(
            "* EXCEPT (terms)", "posexplode(terms) AS (offset, term)"
        )
        query_terms = phrase_terms.withColumn(
            "term", explode(array("term", lit(BOUNDS_TERM)))
        )
        query_terms = query_terms.groupBy("term").agg(
            collect_set("block").alias("blocks")
        )
        posting_lists = lookup(self.postings, query_terms, ["term"], "inner")
        routed_phrases = _route_phrases_to_segments(
            phrase_terms,
            materialize(posting_lists.select("segment", "term", "frequency")),
        )
        key_type = self.postings.schema["documents"].dataType.elementType.simpleString()
        return (
            posting_lists.selectExpr("* EXCEPT (blocks)", "explode(blocks) AS block")
            .groupBy("segment", "block")
            .cogroup(routed_phrases.groupBy("segment", "block"))
            .applyInArrow(
                lambda posting_table, phrase_table: _search_segment(
                    posting_table, phrase_table, slop
                ),
                f"phrase_id {column_sql_type(phrases, 'phrase_id')}, key {key_type}, start int, end int",
            )
        )


def _assign_phrase_blocks(phrases: DataFrame, phrases_per_block: int) -> DataFrame:
    """Deduplicate non-empty phrases and assign each a unique ``number`` and a ``block``."""
    phrases = materialize(
        phrases.selectExpr("phrase_id", "cast(terms AS array<binary>) AS terms")
        .filter("size(terms) > 0")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    num_blocks = max(math.ceil(phrases.count() / phrases_per_block), 1)
    return phrases.withColumn("block", pmod(xxhash64("number"), lit(num_blocks)))


def _route_phrases_to_segments(
    phrase_terms: DataFrame, segment_terms: DataFrame
) -> DataFrame:
    """Sort each phrase's terms by frequency and join it to segments containing the rarest one."""
    term_frequencies = segment_terms.groupBy("term").agg(
        F.sum("frequency").alias("frequency")
    )
    return (
        lookup(phrase_terms, term_frequencies, ["term"])
        .groupBy("block", "number", "phrase_id")
        .agg(
            expr(
                "sort_array(collect_list((coalesce(frequency, 0), term, offset))) AS uses"
            )
        )
        .selectExpr(
            "block", "phrase_id", "uses.term AS terms", "uses.offset AS offsets"
        )
        .join(segment_terms, col("terms")[0] == col("term"))
        .select("segment", "block", "phrase_id", "terms", "offsets")
    )


def _index_segments(batches: Batches, segment_bytes: int) -> Batches:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, block in enumerate(
        iter_text_blocks(batches, segment_bytes), first_segment_id
    ):
        vocabulary, term_ids, doc_bounds = tokenize_texts(block["text"].to_pylist())
        sorted_postings = np.sort(
            term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
        )
        frequencies = np.concatenate([[len(doc_bounds)], np.bincount(term_ids)]).astype(
            np.int32
        )
        positions = np.concatenate(
            [doc_bounds.astype(np.int32), sorted_postings.astype(np.int32)]
        )
        doc_counts = np.zeros_like(frequencies)
        doc_counts[0] = len(block)
        yield pa.record_batch(
            {
                "segment": np.full(len(frequencies), segment_id),
                "term": pa.concat_arrays([pa.array([BOUNDS_TERM]), vocabulary]),
                "frequency": frequencies,
                "positions": list_array(frequencies, positions),
                "documents": list_array(doc_counts, block["key"]),
            }
        )


def _search_segment(posting_lists: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    """Match phrases against one segment's posting lists. Terms must be sorted rarest first."""
    vocabulary = posting_lists["term"].combine_chunks()
    frequencies = posting_lists["frequency"].to_numpy()
    positions = pc.list_flatten(posting_lists["positions"]).to_numpy()
    doc_bounds = posting_lists["positions"][
        vocabulary.index(BOUNDS_TERM).as_py()
    ].values.to_numpy()
    # Pack all lists into one sorted array. A trailing sentinel keeps binary searches in bounds.
    postings = np.append(
        range_indices(frequencies) << 32 | positions, np.iinfo(np.int64).max
    )

    term_ids = pc.index_in(pc.list_flatten(phrases["terms"]), vocabulary).fill_null(
        len(vocabulary)
    )
    term_ids = term_ids.to_numpy().astype(np.int64)
    offsets = pc.list_flatten(phrases["offsets"]).to_numpy().astype(np.int64)
    phrase_lengths = pc.list_value_length(phrases["terms"]).to_numpy()
    rarest_idx = np.cumsum(phrase_lengths) - phrase_lengths
    candidate_counts = frequencies[term_ids[rarest_idx]]
    list_starts = np.cumsum(frequencies)[term_ids[rarest_idx]] - candidate_counts

    matches = [np.empty((6, 0), np.int64)]
    for low, high in split_by_size(candidate_counts, CANDIDATES_PER_STEP):
        phrase_idx = low + range_indices(candidate_counts[low:high])
        pos = positions[
            concat_ranges(list_starts[low:high], candidate_counts[low:high])
        ]
        doc_idx = np.searchsorted(doc_bounds, pos, side="right") - 1
        term_idx = rarest_idx[phrase_idx]
        candidates = np.stack(
            [
                phrase_idx,
                doc_idx,
                pos - offsets[term_idx],
                pos,
                pos + 1,
                term_ids[term_idx] << 32 | pos,
            ]
        )
        for step in range(1, phrase_lengths[low:high].max() + 1):
            is_complete = phrase_lengths[candidates[0]] == step
            matches.append(candidates[:, is_complete])
            candidates = candidates[:, ~is_complete]
            term_idx = rarest_idx[candidates[0]] + step
            candidates = _intersect_postings(
                candidates,
                postings,
                doc_bounds,
                term_ids[term_idx],
                offsets[term_idx],
                slop,
            )
    phrase_idx, doc_idx, _, start, end, _ = np.concatenate(matches, axis=1)
    return pa.table(
        {
            "phrase_id": phrases["phrase_id"].take(phrase_idx),
            "key": pc.list_flatten(posting_lists["documents"]).take(doc_idx),
            "start": (start - doc_bounds[doc_idx]).astype(np.int32),
            "end": (end - doc_bounds[doc_idx]).astype(np.int32),
        }
    )


def _intersect_postings(
    candidates: np.ndarray,
    postings: np.ndarray,
    doc_bounds: np.ndarray,
    term_ids: np.ndarray,
    offsets: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Keep candidates whose next term matches within ``slop``, and extend their spans to cover it.

    Repeats of a term are processed consecutively, so only ``last_posting`` could be matched twice.
    """
    phrase_idx, doc_idx, origin, start, end, last_posting = candidates
    min_posting = term_ids << 32 | np.maximum(
        origin + offsets - slop, doc_bounds[doc_idx]
    )
    min_posting = np.where(
        last_posting >> 32 == term_ids,
        np.maximum(min_posting, last_posting + 1),
        min_posting,
    )
    max_pos = np.minimum(origin + offsets + slop, doc_bounds[doc_idx + 1] - 1)
    last_posting = postings[np.searchsorted(postings, min_posting)]
    pos = last_posting - (term_ids << 32)
    start = np.minimum(start, pos)
    end = np.maximum(end - 1, pos) + 1
    return np.stack([phrase_idx, doc_idx, origin, start, end, last_posting])[
        :, pos <= max_pos
    ]
