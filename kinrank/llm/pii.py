"""Replace PII and credentials with realistic surrogates.

Surrogates are assigned across the whole corpus. All mentions of an entity get the same surrogate
regardless of spelling, no two entities share one, and none matches a real entity in the corpus.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    length,
    struct,
    when,
)

from kinrank.llm import surrogates
from kinrank.llm.blocks import Batches, iter_text_blocks
from kinrank.llm.documents import (
    join_by_document_key,
    select_keyed_texts,
    text_bytes,
    column_sql_type,
    temp_column_name,
)
from kinrank.llm.entities import find_entities, normalize_entity
from kinrank.llm.spans import splice
from kinrank.operators.joins import salted_join
from kinrank.sources.scratch import keeps_only_result, materialize

BLOCK_BYTES = 2**22
# This limit is only reached when nearly all valid values for an entity kind are in use.
MAX_PASSES = 200
ENTITY_KEY_COLUMNS = ["kind", "identity"]
MENTION_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "surface": pa.string(),
        "identity": pa.string(),
    }
)


def replace_pii(
    documents: DataFrame, secret: bytes, report: str | None = None
) -> DataFrame:
    """Replace the entities that :mod:`kinrank.llm.entities` detects in ``text`` with surrogates.

    All other bytes are preserved, so null and empty texts are unchanged. Duplicate rows are
    rewritten identically, and the result is deterministic for a given corpus and ``secret``. If
    an ``n_chars`` column exists, it is recomputed for rows whose text changed.

    Args:
        report: Name of an optional output column listing each mention's ``start`` and ``end``
            byte offsets in the original text, its ``kind`` and its ``replacement``.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    edits_col = temp_column_name()
    rewritten = splice(text_bytes(), col(edits_col)).cast("string")
    result = join_by_document_key(
        documents,
        _build_replacements(documents, secret).withColumnRenamed("edits", edits_col),
    )
    result = result.withColumn("text", when(isnotnull("text"), rewritten))
    if "n_chars" in documents.columns:
        n_chars = when(isnull(edits_col), col("n_chars")).otherwise(length("text"))
        result = result.withColumn("n_chars", n_chars)
    if report:
        result = result.withColumn(report, coalesce(edits_col, F.array()))
    return result.drop(edits_col)


def assign_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``identity``) pair.

    Each pass generates a candidate for every unassigned entity. A candidate that is neither a real
    value nor already in use goes to the entity with the smallest key that generated it. The other
    entities retry, falling back to a wider format after repeated collisions.

    Raises:
        ValueError: If a kind has too few valid values left for its entities.
    """
    unassigned = materialize(entities.select(ENTITY_KEY_COLUMNS).distinct())
    used_values = unassigned.selectExpr("identity AS surrogate")
    assignments = []
    for attempt in range(MAX_PASSES):
        candidate = _apply_row_udf(
            partial(surrogates.propose, secret, attempt=attempt), *ENTITY_KEY_COLUMNS
        )
        accepted = materialize(
            unassigned.withColumn("surrogate", candidate)
            .groupBy("surrogate")
            .agg(F.min(struct(*ENTITY_KEY_COLUMNS)).alias("entity"))
            .join(used_values, "surrogate", "left_anti")
            .select("entity.*", "surrogate")
        )
        assignments.append(accepted)
        used_values = used_values.union(accepted.select("surrogate"))
        unassigned = materialize(
            unassigned.join(accepted, ENTITY_KEY_COLUMNS, "left_anti")
        )
        if unassigned.isEmpty():
            return reduce(DataFrame.union, assignments)
    raise ValueError(
        f"Too few unused values of the kind {unassigned.first().kind} are left"
    )


@keeps_only_result
def _build_replacements(documents: DataFrame, secret: bytes) -> DataFrame:
    """Build each document's replacements. Intermediate tables contain raw PII and are deleted."""
    texts = select_keyed_texts(documents)
    fields = "start int, end int, kind string, surface string, identity string"
    mentions = materialize(
        texts.mapInArrow(
            _detect_entities, f"{fields}, key {column_sql_type(texts, 'key')}"
        )
    )
    replacement = _apply_row_udf(surrogates.spell_like, "surface", "kind", "surrogate")
    return (
        salted_join(
            mentions, assign_surrogates(mentions, secret), ENTITY_KEY_COLUMNS, "inner"
        )
        .withColumn("replacement", replacement)
        .groupBy("key")
        .agg(expr("sort_array(collect_set((start, end, kind, replacement))) AS edits"))
    )


def _apply_row_udf(func, *columns: str) -> Column:
    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(array.to_pylist() for array in arrays)), pa.string()
        )

    return arrow_udf(apply_to_batch, "string")(*columns)


def _detect_entities(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        texts = enumerate(block["text"].to_pylist())
        if detections := [
            (row_idx, mention)
            for row_idx, text in texts
            for mention in _find_mentions(text)
        ]:
            row_indices, mentions = zip(*detections)
            mention_batch = pa.RecordBatch.from_struct_array(
                pa.array(mentions, MENTION_TYPE)
            )
            yield mention_batch.append_column(
                "key", block["key"].take(list(row_indices))
            )


def _find_mentions(data: bytes) -> Iterator[tuple]:
    """Yield the entity mentions in a text with their byte offsets, skipping invalid UTF-8 bytes."""
    text = data.decode(errors="surrogateescape")
    char_offset = byte_offset = 0
    for start, end, kind in find_entities(text):
        surface = text[start:end]
        byte_start = byte_offset + len(
            text[char_offset:start].encode(errors="surrogateescape")
        )
        char_offset = end
        byte_offset = byte_start + len(surface.encode())
        yield byte_start, byte_offset, kind, surface, normalize_entity(kind, surface)
