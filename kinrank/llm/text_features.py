"""Document-level text quality features for any language with space-delimited words."""

import string

import numpy as np
import pyarrow.compute as pc

from kinrank.llm.blocks import range_indices
from kinrank.llm.words import tokenize_texts

BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
]
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(BYTE_CLASSES)
            if chr(byte) in members
        ),
        255,
    )
    for byte in range(256)
)
SMOOTHING_WORDS = 5
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 25
SENTENCE_ENDS = (b".", b"?", b"!", b'"')


def compute_text_statistics(texts: list[bytes]) -> np.ndarray:
    """Return one row per text: the word count followed by byte, line and word ratios."""
    n_words, word_ratios = _word_ratios(texts)
    byte_and_line_ratios = [_byte_ratios(text) + _line_ratios(text) for text in texts]
    return np.column_stack([n_words, byte_and_line_ratios, word_ratios])


def compute_deviation_features(
    statistics: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    """Build linear model features from each ratio's deviation above and below the baseline.

    Too much punctuation is as informative as too little, so each direction is a separate feature.
    Ratios are noisy for very short texts, so their deviations are shrunk towards zero.
    """
    n_words = statistics[:, :1]
    deviation = (
        (np.sqrt(statistics) - np.sqrt(baseline))[:, 1:]
        * n_words
        / (n_words + SMOOTHING_WORDS)
    )
    return np.hstack(
        [np.maximum(deviation, 0), np.maximum(-deviation, 0), 1 / np.sqrt(n_words + 1)]
    )


def _byte_ratios(text: bytes) -> list[float]:
    classes = text.translate(_CLASS_OF_BYTE, string.ascii_lowercase.encode())
    return [
        classes.count(class_id) / max(len(text), 1)
        for class_id in range(len(BYTE_CLASSES))
    ]


def _line_ratios(text: bytes) -> list[float]:
    """Return the ratios of duplicate lines and of lines ending in terminal punctuation."""
    lines = [line for line in map(bytes.strip, text.splitlines()) if line] or [b""]
    n_terminated = sum(line.endswith(SENTENCE_ENDS) for line in lines)
    return [1 - len(set(lines)) / len(lines), n_terminated / len(lines)]


def _word_ratios(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count and word-level ratios for each text.

    The ratios cover short words, long words, consecutive repeats, all repeats, and repeats of the
    most frequent word.
    """
    vocabulary, term_ids, bounds = tokenize_texts(texts)
    n_words = np.diff(bounds)
    text_ids = range_indices(n_words)
    lengths = pc.binary_length(vocabulary).to_numpy()[term_ids]
    text_term_keys = text_ids << 32 | term_ids
    unique_keys, term_counts = np.unique(text_term_keys, return_counts=True)
    max_repeats = np.zeros_like(n_words)
    np.maximum.at(max_repeats, unique_keys >> 32, term_counts - 1)

    def count_per_text(word_text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(word_text_ids, minlength=len(texts))

    counts = [
        count_per_text(text_ids[lengths <= SHORT_WORD_BYTES]),
        count_per_text(text_ids[lengths >= LONG_WORD_BYTES]),
        count_per_text(text_ids[1:][text_term_keys[1:] == text_term_keys[:-1]]),
        n_words - count_per_text(unique_keys >> 32),
        max_repeats,
    ]
    return n_words, np.column_stack(counts) / np.maximum(n_words, 1)[:, None]
