"""Detect license notices in documents.

Documents and templates are split into short, overlapping word windows. MinHash LSH over each
window's bigrams retrieves candidate templates, and each candidate is verified by computing the
exact containment of its shingles in the surrounding text. The scan requires no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, sort_array

from kinrank.llm.blocks import split_by_size, range_indices, concat_ranges, hash_uint64
from kinrank.llm.documents import text_bytes
from kinrank.llm.license_templates import COMMON_LICENSES, Template
from kinrank.llm.words import TokenizedTexts, tokenize_texts

SHINGLE_WORDS = 5
STRIDE = 4
# This length guarantees that every shingle is fully contained in one window.
WINDOW_WORDS = STRIDE + SHINGLE_WORDS - 1
ROWS_PER_BAND = 2

# Limits the size of the template index, which is copied to every task.
MAX_TEMPLATE_WORDS = 200_000
BLOCK_BYTES = 2**21
WINDOWS_PER_STEP = 2**13
FILTER_BITS = 22

MATCHES_TYPE = "array<struct<license: string, containment: double, first_word: int, end_word: int>>"


class Match(NamedTuple):
    license: str
    containment: float
    first_word: int
    end_word: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    containment: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Add ``matches`` (the notices in ``text``, in order) and ``licenses`` (their sorted names).

    Matching ignores ASCII case, punctuation and line breaks. Overlapping matches are resolved by
    highest containment, then longest span, then license name. Each row is scanned independently
    and without truncation; null and empty texts have no matches.

    Args:
        containment: Minimum fraction of a template's five-word shingles that must appear in a
            passage at most twice its length. A template under five words is a single shingle.
        recall: Worst-case probability that LSH retrieves a match.
    """
    index = TemplateIndex(templates, containment, recall)
    fields = zip(Match._fields, [pa.string(), pa.float64(), pa.int32(), pa.int32()])
    matches_type = pa.list_(pa.struct(list(fields)))

    def scan_batch(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        blocks = (
            texts[start:end].to_pylist()
            for start, end in split_by_size(sizes, BLOCK_BYTES)
        )
        return pa.array(
            [matches for block in blocks for matches in index.scan(block)], matches_type
        )

    scanned = documents.withColumn(
        "matches", arrow_udf(scan_batch, MATCHES_TYPE)(text_bytes())
    )
    return scanned.withColumn("licenses", sort_array(array_distinct("matches.license")))


def min_bands_for_recall(similarity: float, recall: float) -> int:
    """Return the minimum number of LSH bands needed to reach ``recall`` at ``similarity``."""
    return math.ceil(math.log1p(-recall) / math.log1p(-(similarity**ROWS_PER_BAND)))


def least_similarity(template_words: int) -> float:
    """Return the Jaccard similarity of text and template windows that share only one shingle."""
    shared_bigrams = min(template_words, SHINGLE_WORDS) - 1
    return shared_bigrams / (
        WINDOW_WORDS - 1 + min(template_words, WINDOW_WORDS) - 1 - shared_bigrams
    )


class TemplateIndex:
    """LSH index of template windows, with each template's shingles for exact verification."""

    def __init__(
        self, templates: Sequence[Template], containment: float, recall: float
    ):
        words = tokenize_texts([template.text.encode() for template in templates])
        self.lengths = np.diff(words.bounds)
        if (
            not templates
            or self.lengths.min() < 3
            or self.lengths.sum() > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"Templates need 3 words each; {MAX_TEMPLATE_WORDS} at most in all"
            )
        self.licenses = [template.license for template in templates]
        self.containment = containment
        self.shingles = [
            set(
                _shingles(
                    _decode_words(words, start, start + length),
                    min(length, SHINGLE_WORDS),
                )
            )
            for start, length in zip(words.bounds, self.lengths)
        ]
        num_bands = min_bands_for_recall(
            min(map(least_similarity, self.lengths)), recall
        )
        shape = (num_bands, ROWS_PER_BAND)
        self.multipliers = (
            np.random.default_rng(0).integers(2**32, size=shape, dtype=np.uint32) | 1
        )

        template_ids, starts = _locate_windows(words)
        keys = self._band_keys(
            _hash_bigrams(words), starts, words.bounds[template_ids + 1]
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.templates = np.tile(template_ids, num_bands)[order]

    def scan(self, texts: list[bytes]) -> list[list[Match]]:
        words = tokenize_texts(texts)
        matches = [[] for _ in texts]
        verified_until = {}
        for text_id, template_id, start in sorted(self._collisions(words)):
            radius = 2 * self.lengths[template_id] + WINDOW_WORDS
            if start >= verified_until.get((text_id, template_id), 0):
                verified_until[text_id, template_id] = start + radius
                text_start, text_end = words.bounds[text_id : text_id + 2]
                low = max(start - radius, text_start)
                high = min(start + 2 * radius, text_end)
                matches[text_id] += self._verify(
                    template_id, _decode_words(words, low, high), low - text_start
                )
        return [_resolve_overlapping_matches(text_matches) for text_matches in matches]

    def _band_keys(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute window keys in band-major order, truncating windows at the end of their text."""
        bigrams = hashes[
            np.minimum(starts + np.arange(WINDOW_WORDS - 1)[:, None], ends - 2)
        ]
        keys = np.zeros((len(self.multipliers), len(starts)), np.uint32)
        for band, multipliers in zip(keys, self.multipliers):
            for multiplier in multipliers:
                band ^= (bigrams * multiplier).min(axis=0)
                band *= multiplier
        return keys.ravel()

    def _collisions(self, words: TokenizedTexts) -> set[tuple[int, int, int]]:
        """Return (text index, template index, window start) for every band key collision."""
        key_filter = np.zeros(2**FILTER_BITS, bool)
        key_filter[self.keys >> (32 - FILTER_BITS)] = True
        hashes, (text_ids, starts), collisions = (
            _hash_bigrams(words),
            _locate_windows(words),
            set(),
        )
        for offset in range(0, len(starts), WINDOWS_PER_STEP):
            batch_text_ids = text_ids[offset:][:WINDOWS_PER_STEP]
            batch_starts = starts[offset:][:WINDOWS_PER_STEP]
            keys = self._band_keys(
                hashes, batch_starts, words.bounds[batch_text_ids + 1]
            )
            candidates = np.flatnonzero(key_filter.take(keys >> (32 - FILTER_BITS)))
            first_hit = np.searchsorted(self.keys, keys[candidates])
            hits = (
                np.searchsorted(self.keys, keys[candidates], side="right") - first_hit
            )
            windows = candidates[range_indices(hits)] % len(batch_starts)
            columns = (
                batch_text_ids[windows],
                self.templates[concat_ranges(first_hit, hits)],
                batch_starts[windows],
            )
            collisions.update(zip(*(column.tolist() for column in columns)))
        return collisions

    def _verify(
        self, template_id: int, passage: list[bytes], offset: int
    ) -> Iterator[Match]:
        """Yield spans of at most twice the template length that meet the containment threshold."""
        template_shingles = self.shingles[template_id]
        length = self.lengths[template_id]
        width = min(length, SHINGLE_WORDS)
        shingles = list(_shingles(passage, width))
        hits = [
            pos for pos, shingle in enumerate(shingles) if shingle in template_shingles
        ]
        for i, start in enumerate(hits):
            if i and hits[i - 1] == start - 1:
                continue
            span_hits = [pos for pos in hits[i:] if pos + width <= start + 2 * length]
            first_positions = {shingles[pos]: pos for pos in reversed(span_hits)}
            if (
                containment := len(first_positions) / len(template_shingles)
            ) >= self.containment:
                end = max(first_positions.values()) + width
                yield Match(
                    self.licenses[template_id],
                    containment,
                    offset + start,
                    offset + end,
                )


def _locate_windows(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting word offset of every window."""
    counts = np.maximum(-(-(np.diff(words.bounds) - 1) // STRIDE), 0)
    text_ids = range_indices(counts)
    return text_ids, words.bounds[text_ids] + STRIDE * concat_ranges(
        np.zeros_like(counts), counts
    )


def _hash_bigrams(words: TokenizedTexts) -> np.ndarray:
    """Hash each pair of adjacent words."""
    term_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    word_hashes = term_hashes[words.terms]
    return (
        hash_uint64(hash_uint64(word_hashes[:-1]) + word_hashes[1:]) >> np.uint64(32)
    ).astype(np.uint32)


def _decode_words(words: TokenizedTexts, start: int, end: int) -> list[bytes]:
    return words.vocabulary.take(words.terms[start:end]).to_pylist()


def _shingles(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[shift:] for shift in range(width)))


def _resolve_overlapping_matches(matches: list[Match]) -> list[Match]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.containment, m.first_word - m.end_word, m)
    ):
        if covered_positions.isdisjoint(
            span := range(match.first_word, match.end_word)
        ):
            selected.append(match)
            covered_positions.update(span)
    return sorted(selected, key=lambda match: match.first_word)
