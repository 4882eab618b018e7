"""Count unigram-model tokens without materializing them, to size a corpus or a data mixture."""

from __future__ import annotations

import heapq
import math
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fleetscope.llm.blocks import (
    as_list,
    map_blocks,
    lengths_to_offsets,
    cache_per_worker,
)
from fleetscope.llm.tokenizing import WordCache, before_blanks, pre_tokenize

# SentencePiece's space marker and its unknown-character penalty, relative to the lowest score.
_SPACE_MARKER = "\u2581"
_UNKNOWN_PENALTY = 10.0


def count_unigram_tokens(docs_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``score`` of each text's best unigram segmentation.

    Uses the normalizer, pieces and scores of the SentencePiece model at ``model_path``. The best
    segmentation maximizes the sum of scores, accumulated in double precision. As in the
    tokenizers, ties favor the longer last piece. An out-of-vocabulary character counts as one
    token per byte if the model has byte fallback; otherwise consecutive ones count as one token.
    Returns one row per input row, without a shuffle. Empty or null text has 0 tokens and score 0.
    """
    get_counter = cache_per_worker(
        docs_df.sparkSession, UnigramCounter, Path(model_path).read_bytes()
    )

    def count_block(doc_ids: pa.Array, texts: pa.StringArray) -> tuple:
        return doc_ids, *get_counter().count(texts)

    return map_blocks(docs_df, count_block, "doc_id long, n_tokens long, score double")


class Lattice:
    """Computes the best segmentation's score and length in a Viterbi pass without backtracking."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, True))
        self._pieces.make_automaton()

    def best(self, text: str) -> tuple[int, float]:
        """Return the number of tokens and the score of the best path through ``text``."""
        # Matches are ordered by end position, longest first, so ">" keeps the longest on a tie.
        matches = self._pieces.iter(text)
        if not self._characters.issuperset(text):
            unknown_edge = (1, self._unknown_score, False)
            unknown_matches = (
                (i, unknown_edge)
                for i, char in enumerate(text)
                if char not in self._characters
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        # Entry i covers the prefix ending at character i; the extra entry at -1 is the empty prefix.
        scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = None
        for end, (length, score, is_piece) in matches:
            score += scores[end - length]
            if score > scores[end]:
                scores[end] = score
                if is_piece:
                    counts[end] = counts[end - length] + 1
                elif self._byte_fallback:
                    counts[end] = counts[end - 1] + len(text[end].encode())
                else:
                    counts[end], last_unknown = (
                        counts[end - 1] + (last_unknown != end - 1),
                        end,
                    )
        return counts[len(text) - 1], scores[len(text) - 1]


class UnigramCounter:
    """Counts tokens in blocks of texts, caching results per word when no piece can span words."""

    def __init__(self, model: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = range(model.get_piece_size())
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
                piece_id
            )
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        lattice = Lattice(scores, byte_fallback=any(map(model.is_byte, piece_ids)))
        self._cache = WordCache(
            lambda words: [lattice.best(word.decode()) for word in words]
        )
        spans_words = " " not in scores or any(
            " " in piece.lstrip(" ") for piece in scores
        )
        self._cuts = None if spans_words else before_blanks

    def count(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of tokens and the score of each text."""
        normalized = [
            self._model.normalize(text).replace(_SPACE_MARKER, " ")
            for text in as_list(texts)
        ]
        words = pre_tokenize(pa.array(normalized, pa.string()), self._cuts)
        counts, scores = (
            np.array(self._cache(words.distinct)).reshape(-1, 2)[words.codes].T
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        return np.diff(lengths_to_offsets(counts)[words.offsets]), np.bincount(
            text_indices, scores, len(texts)
        )
