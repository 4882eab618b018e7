"""Reference implementation that encodes one full text at a time with ``tokenizers``."""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers import Tokenizer

from fleetscope.llm.tokenizing import get_tokenizer_path

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def ids_of(name: str, text: str | None, end_id: int) -> list[int]:
    """Return the token ids of ``text`` followed by ``end_id``."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(ids: list[int]) -> bytes:
    """Serialize ``ids`` as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()
