"""A SentencePiece BPE vocabulary, stored as arrays for vectorized lookups on executors."""

from __future__ import annotations

import os
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from daybook.llm.runs import RaggedArray, utf8_bytes, utf8_widths

SPACE_MARK = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Detects text normalization: repeated and surrounding spaces, a tab, a capital, a ligature and a full-width letter.
_PROBE = " A  b\tﬁ ａ "


class Vocabulary:
    """A model's pieces, indexed by id, and its BPE merge rules.

    ``nothing`` is a sentinel id, one past the last piece. It never merges and has the lowest priority in ``ranks``.
    """

    def __init__(self, model: SentencePieceProcessor):
        self.nothing = model.get_piece_size()
        special_checks = (model.is_byte, model.is_control, model.is_unknown)
        normal_ids = [
            idx
            for idx in range(self.nothing)
            if not any(check(idx) for check in special_checks)
        ]
        ids = {
            model.id_to_piece(idx).replace(SPACE_MARK, " "): idx for idx in normal_ids
        }
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        surfaces = dict.fromkeys(range(self.nothing + 1), b"") | {
            idx: text.encode() for text, idx in ids.items()
        }
        surfaces |= {
            idx: bytes([byte]) for byte, idx in enumerate(self._byte_ids.tolist())
        }
        surfaces |= dict.fromkeys((model.unk_id(), self.nothing), "�".encode())
        self.surfaces = pa.array(surfaces.values(), pa.large_binary())
        self.texts = pa.array(ids.keys(), pa.string())

        scores = [*map(model.get_score, range(self.nothing)), -np.inf]
        if (
            not all(score.is_integer() for score in scores[:-1])
            or sum(scores[idx] == 0 for idx in normal_ids) > 1
        ):
            raise ValueError(
                "the model is not of the merge type, or has pieces that are matched before merging"
            )
        self.ranks = np.unique(np.negative(scores), return_inverse=True)[1]

        splits = (
            (text[:pos], text[pos:], idx)
            for text, idx in ids.items()
            for pos in range(1, len(text))
        )
        merges = [
            (ids[left], ids[right], idx)
            for left, right, idx in splits
            if left in ids and right in ids
        ]
        left_ids, right_ids, merged_ids = np.array(merges).T
        self._pairs = pd.Index(self._pair_keys(left_ids, right_ids))
        self._products = np.append(merged_ids, self.nothing).astype(np.int32)

        char_ids = {ord(text): idx for text, idx in ids.items() if len(text) == 1}
        self._letter_ids = np.full(max(char_ids) + 2, self.nothing, np.int32)
        self._letter_ids[list(char_ids)] = list(char_ids.values())

        bigrams = np.array(
            list(
                {
                    (ids[left], ids[right])
                    for text in ids
                    for left, right in pairwise(text)
                }
            )
        )
        mergeable_ids = np.unique(bigrams)
        self._seats = np.zeros(self.nothing, np.int32)
        self._seats[mergeable_ids] = np.arange(1, len(mergeable_ids) + 1)
        self._adjacent = np.zeros((len(mergeable_ids) + 1,) * 2, bool)
        self._adjacent[tuple(self._seats[bigrams.T])] = True

    def symbols(self, texts: RaggedArray) -> RaggedArray:
        """Return the piece ids before merging: one per character, with byte fallback for unknown characters."""
        ids = self._letter_ids.take(texts.values, mode="clip")
        unknown = np.flatnonzero(ids == self.nothing)
        insert_positions = np.repeat(unknown, utf8_widths(texts.values[unknown]) - 1)
        ids = np.insert(ids, insert_positions, self.nothing)
        ids[ids == self.nothing] = self._byte_ids[utf8_bytes(texts.values[unknown])]
        return RaggedArray(
            ids,
            texts.lengths + np.diff(np.searchsorted(insert_positions, texts.offsets)),
        )

    def pre_tokens(self, symbols: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Split between symbols that are never adjacent in any piece, since no merge can cross such a boundary.

        Returns the pre-tokens and the pre-token count for each text.
        """
        matrix_indices = self._seats.take(symbols.values)
        is_boundary = np.ones(len(matrix_indices) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent.take(
            matrix_indices[:-1] * len(self._adjacent) + matrix_indices[1:]
        )
        is_boundary[symbols.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(symbols.values, np.diff(boundaries)), np.diff(
            np.searchsorted(boundaries, symbols.offsets)
        )

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or ``nothing`` if the pair has no merge rule."""
        return self._products.take(
            self._pairs.get_indexer(self._pair_keys(left.astype(np.int64), right))
        )

    def product(self, left: int, right: int) -> int:
        key = self._pair_keys(left, right)
        return (
            self._products.item(self._pairs.get_loc(key))
            if key in self._pairs
            else self.nothing
        )

    def _pair_keys(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        return left * (self.nothing + 1) + right


@cache
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``.model`` file, defaulting to ``DEFAULT_MODEL`` under ``$TOKENIZER_DIR``.

    Only the driver needs the file. For lossless decoding, the model must support byte fallback, prepend a single
    space to the text and apply no other normalization.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)
    preserves_text = model.normalize(_PROBE) == f" {_PROBE}".replace(" ", SPACE_MARK)
    if not preserves_text or not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError(f"{path} normalises text or lacks byte fallback")
    return Vocabulary(model)


def with_leading_space(texts: RaggedArray) -> RaggedArray:
    """Prepend a space to each non-empty text, so that its first word is encoded like any other."""
    non_empty = texts.lengths > 0
    return RaggedArray(
        np.insert(texts.values, texts.offsets[:-1][non_empty], ord(" ")),
        texts.lengths + non_empty,
    )
