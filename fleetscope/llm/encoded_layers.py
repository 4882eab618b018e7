"""Decode the encodings nested in a text, tracking the source offset of each character.

Decoded bytes are stored as the characters U+0000 to U+00FF, so every layer is a string.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

Span = tuple[int, int]

# Percent, backslash and HTML escapes, followed by full-width ASCII and zero-width characters.
_ESCAPE = re.compile(
    r"%(?P<url>[0-9A-Fa-f]{2})"
    r"|\\(?:x(?P<byte>[0-9A-Fa-f]{2})|u(?P<short>[0-9A-Fa-f]{4})|U000(?P<long>[0-9A-Fa-f]{5}))"
    r"""|\\(?P<quoted>["'/\\])"""
    r"|&#(?:[xX](?P<entity>[0-9A-Fa-f]{1,5})|(?P<decimal>[0-9]{1,6}));"
    r"|&(?P<named>quot|apos|amp);"
    r"|(?P<wide>[\uff01-\uff5e])"
    r"|(?P<hidden>[\u200b-\u200d\u2060\ufeff])"
)
_ESCAPE_MARKER = re.compile(r"[%\\&\uff01-\uff5e\u200b-\u200d\u2060\ufeff]")
_NAMED_ENTITIES = {"quot": '"', "apos": "'", "amp": "&"}
_FULLWIDTH_OFFSET = 0xFEE0

# Standard or URL-safe base64 of at least 14 bytes, optionally wrapped at 60 or more characters.
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(
    rf"{_BASE64_CHAR}{{19,}}+(?:(?<={_BASE64_CHAR}{{60}})\r?\n{_BASE64_CHAR}++)*"
)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n")

# Magic bytes of gzip, zlib, bzip2 and xz streams.
_MAGIC = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ)"
)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=2**27),
}
_INPUT_CHUNK_BYTES = 64

# Budget for the total decoded size of one text: a fixed amount plus an amount per character.
_ALLOWANCE, _ALLOWANCE_PER_CHARACTER = 2**25, 64


class Layer(NamedTuple):
    """A text, or a decoded part of its ``parent``; ``to_parent`` maps spans back to the parent.

    An ``opaque`` layer may be incomplete, and is not decoded any further.
    """

    content: str
    parent: Layer | None = None
    to_parent: Callable[[int, int], Span] | None = None
    opaque: bool = False

    def origin(self, start: int, end: int) -> Span:
        """Return the span of the original text that a span of this layer was decoded from."""
        layer = self
        while layer.parent is not None:
            (start, end), layer = layer.to_parent(start, end), layer.parent
        return int(start), int(end)


def decode_layers(text: str) -> Iterator[Layer]:
    """Yield ``text`` and every layer that can be decoded from it, at any depth.

    Layers are deduplicated by content and source span, which prevents cycles. Once the size budget
    is exhausted, for example by a decompression bomb, further layers are marked opaque.
    """
    budget = _ALLOWANCE + _ALLOWANCE_PER_CHARACTER * len(text)
    worklist, seen = deque([Layer(text)]), set()
    while worklist:
        yield (layer := worklist.popleft())
        for inner in _decode_inner_layers(layer, lambda: budget):
            if inner.content and (key := _dedup_key(inner)) not in seen:
                seen.add(key)
                budget -= len(inner.content)
                if budget >= 0:
                    worklist.append(inner)
                else:
                    yield inner._replace(opaque=True)


def _dedup_key(layer: Layer) -> tuple[bytes, Span]:
    digest = hashlib.sha256(layer.content.encode(errors="surrogatepass")).digest()
    return digest, layer.origin(0, len(layer.content))


def _decode_inner_layers(
    layer: Layer, get_budget: Callable[[], int]
) -> Iterator[Layer]:
    yield from _unescaped(layer)
    yield from _decode_base64(layer)
    if layer.parent is not None:
        yield from _decompress_streams(layer, get_budget)


def _unescaped(layer: Layer) -> Iterator[Layer]:
    """Decode one level of URL and Unicode escapes throughout the layer."""
    if not _ESCAPE_MARKER.search(layer.content):
        return
    is_char_start = np.ones(len(layer.content) + 1, bool)

    def replace(escape: re.Match) -> str:
        character = _decode_escape(escape.lastgroup, escape[escape.lastgroup])
        is_char_start[escape.start() + len(character) : escape.end()] = False
        return character

    content, n_escapes = _ESCAPE.subn(replace, layer.content)
    if n_escapes:
        offsets = np.flatnonzero(is_char_start).astype(np.int32)
        yield Layer(content, layer, lambda start, end: (offsets[start], offsets[end]))


def _decode_escape(kind: str, value: str) -> str:
    match kind:
        case "quoted":
            return value
        case "named":
            return _NAMED_ENTITIES[value]
        case "wide":
            return chr(ord(value) - _FULLWIDTH_OFFSET)
        case "hidden":
            return ""
        case _:
            return chr(int(value, 10 if kind == "decimal" else 16))


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, since it may start with unrelated text."""
    for run in _BASE64.finditer(layer.content):
        # Skip long single-case words as prose; encoded text mixes cases and digits.
        if run[0].isalpha() and (run[0][1:].islower() or run[0].isupper()):
            continue
        encoded = run[0].translate(_TO_STANDARD_BASE64)
        run_offsets = run.start() + np.flatnonzero(
            np.frombuffer(run[0].encode(), np.uint8) > 0x20
        )
        for shift in range(4):
            aligned = encoded[shift : len(encoded) - ((len(encoded) - shift) % 4 == 1)]

            def to_parent(
                start: int, end: int, offsets: np.ndarray = run_offsets[shift:]
            ) -> Span:
                return offsets[start * 4 // 3], offsets[(end * 4 - 1) // 3] + 1

            yield Layer(
                binascii.a2b_base64(aligned + "==").decode("latin-1"), layer, to_parent
            )


def _decompress_streams(layer: Layer, get_budget: Callable[[], int]) -> Iterator[Layer]:
    """Decompress each stream up to its first error; any output span maps to the whole stream."""
    for magic in _MAGIC.finditer(layer.content):
        decompressor = _DECOMPRESSORS[magic.lastgroup]()
        limit = max(get_budget(), 0) + 1
        content, end = bytearray(), magic.start()
        while (
            end < len(layer.content) and len(content) < limit and not decompressor.eof
        ):
            chunk = layer.content[end : end + _INPUT_CHUNK_BYTES].encode(
                "latin-1", "replace"
            )
            try:
                content += decompressor.decompress(chunk, limit - len(content))
            except (zlib.error, lzma.LZMAError, OSError):
                break
            end += len(chunk) - len(decompressor.unused_data)
        span = magic.start(), end if len(content) < limit else len(layer.content)
        yield Layer(content.decode("latin-1"), layer, lambda *_, span=span: span)
