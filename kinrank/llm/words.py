"""Batch tokenization into dictionary-encoded words, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

# A word is a run of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0 for byte in range(256)
)
_LOWERCASE_WORD_BYTES = _WORD_BYTES.lower()


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the Unicode version."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokenize_column(text: Column | str) -> Column:
    """Tokenize a text column into an array of words, matching :func:`tokenize_texts`."""
    return regexp_extract_all(
        lower_ascii(coalesce(text, lit(""))), lit(WORD_PATTERN), 0
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts, concatenated in input order.

    Attributes:
        vocabulary: The distinct words, with ASCII letters lowercased.
        terms: The vocabulary index of each word.
        bounds: Offsets into ``terms``. Text ``i`` is ``terms[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    terms: np.ndarray
    bounds: np.ndarray


def tokenize_texts(texts: list[bytes]) -> TokenizedTexts:
    normalized = b"\0".join([b"", *texts, b""]).translate(_LOWERCASE_WORD_BYTES)
    in_word = np.frombuffer(normalized, np.uint8) != 0
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(normalized.translate(None, b"\0")),
    ]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)
