"""Language-independent, document-level text statistics used for quality scoring."""

from __future__ import annotations

import math
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fleetscope.llm.blocks import sanitized_text

# ASCII character classes whose relative frequencies are measured.
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#*$%&|<>{}[]\\^~_=+",
    "stops": ".,;:",
    "shouts": "!?",
}
_REPETITION_RATIOS = (
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
    "repeated_lines",
)
STATISTICS = ("log_words", "log_word_length", *_REPETITION_RATIOS, *_CHARACTER_CLASSES)

_CHARACTER_CLASS_MASKS = np.array(
    [[chr(b) in chars for b in range(256)] for chars in _CHARACTER_CLASSES.values()]
)


def text_statistics() -> Column:
    """Return the ``STATISTICS`` of the ``text`` column as an array; zeros if null or blank."""

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        statistics = [
            compute_statistics(text.as_py()) for text in texts.cast(pa.binary())
        ]
        return pa.array(statistics, pa.list_(pa.float64()))

    return arrow_udf(compute_batch_statistics, "array<double>")(sanitized_text())


def compute_statistics(text: bytes) -> list[float]:
    """Return the ``STATISTICS`` of UTF-8 text. Ratios are square-rooted to stabilize variance."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    word_counts = Counter(words)
    n_word_bytes = sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = [
        1 - len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        (len(words) - 1 - len(set(pairwise(words)))) / len(words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        *(class_counts / n_word_bytes).tolist(),
    ]
    return [
        math.log1p(len(words)),
        math.log(n_word_bytes / len(words)),
        *map(math.sqrt, ratios),
    ]
