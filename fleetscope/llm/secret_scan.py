"""Detect and redact credentials in text, including those inside nested encodings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from fleetscope.llm.blocks import as_list, map_blocks, sanitized_text
from fleetscope.llm.encoded_layers import Layer, decode_layers

# Maps each kind of secret to its regex and the minimum length of the last capture group.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
OPAQUE = "opaque"
KINDS = (*PATTERNS, OPAQUE)
MASK = "[REDACTED]"

_MATCHERS = [
    (kind, re.compile(pattern), min_length)
    for kind, (pattern, min_length) in PATTERNS.items()
]


class Finding(NamedTuple):
    """A detected span in code points (end exclusive) and whether detection required decoding."""

    kind: str
    start: int
    end: int
    decoded: bool


def scan_secrets(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``findings``, an array of ``Finding`` sorted by start, kind and end.

    Plaintext matches are leftmost and non-overlapping within a kind. URL, Unicode, base64 and
    compressed layers are decoded to any depth and also scanned; an encoded secret is reported at
    its span in the original text. Content too large to decode safely is reported as ``opaque``.
    Returns one row per input row, without a shuffle. An empty or null text has no findings.
    """

    def scan_block(doc_ids: pa.Array, texts: pa.StringArray) -> tuple:
        return doc_ids, [find_secrets(text) for text in as_list(texts)]

    findings_type = (
        "array<struct<kind: string, start: long, end: long, decoded: boolean>>"
    )
    return map_blocks(docs_df, scan_block, f"doc_id long, findings {findings_type}")


def redact_secrets(docs_df: DataFrame, mask: str = MASK) -> DataFrame:
    """Mask every ``scan_secrets`` finding in ``text``, merging overlapping spans.

    All rows and other columns are preserved, and a null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_mask_secrets(text, mask) for text in as_list(texts)], pa.string()
        )

    redacted_text = arrow_udf(redact_batch, "string")(sanitized_text())
    return docs_df.withColumn("text", when(col("text").isNotNull(), redacted_text))


def find_secrets(text: str) -> list[Finding]:
    """Return the deduplicated, sorted findings for a single text."""
    decoded_by_span = {}
    for layer in decode_layers(text):
        for kind, start, end in _find_secret_matches(layer):
            decoded_by_span.setdefault(
                (kind, *layer.origin(start, end)), layer.parent is not None
            )
    findings = [Finding(*span, decoded) for span, decoded in decoded_by_span.items()]
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _find_secret_matches(layer: Layer) -> Iterator[tuple[str, int, int]]:
    if layer.opaque:
        yield OPAQUE, 0, len(layer.content)
    for kind, matcher, min_length in _MATCHERS:
        for match in matcher.finditer(layer.content):
            if len(match[matcher.groups]) >= min_length:
                yield kind, *match.span()


def _mask_secrets(text: str, mask: str) -> str:
    parts, cursor = [], 0
    for finding in find_secrets(text):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], mask]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
