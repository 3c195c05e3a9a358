"""Ragged integer arrays for vectorised processing of texts, words and tokens with NumPy."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored as one flat array of 32-bit ``values`` and the row ``lengths``."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build an array with one row of code points per text."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
        )
        code_points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), np.int32)
        return cls(code_points, pc.utf8_length(texts).to_numpy().astype(np.int64))

    def __len__(self) -> int:
        return len(self.lengths)

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each row, followed by the end offset of the last row."""
        return np.concatenate([[0], np.cumsum(self.lengths)])

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one element per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the values inside any [start, end) range of flat offsets."""
        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(self.values) + 1)
            for bounds in (starts, ends)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat start and end offsets of each maximal run of True in ``mask``, split at row boundaries."""
        continues = np.zeros(len(mask) + 1, bool)
        continues[1:-1] = mask[1:] & mask[:-1]
        continues[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues[:-1]),
            np.flatnonzero(mask & ~continues[1:]) + 1,
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        shifts = self.offsets[indices] - (np.cumsum(lengths) - lengths)
        return RaggedArray(
            self.values[np.repeat(shifts, lengths) + np.arange(lengths.sum())], lengths
        )

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        encoded = self.as_binary().dictionary_encode()
        lengths = pc.binary_length(encoded.dictionary).to_numpy() // 4
        values = np.frombuffer(encoded.dictionary.buffers()[2], np.int32, lengths.sum())
        return RaggedArray(values, lengths), encoded.indices.to_numpy()

    def as_binary(self) -> pa.Array:
        return _to_arrow_array(pa.large_binary(), self.offsets * 4, self.values)

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def as_texts(self) -> pa.Array:
        """Convert each row of code points to a string. The inverse of ``of_texts``."""
        offsets = np.concatenate([[0], np.cumsum(self.sums(utf8_widths(self.values)))])
        return _to_arrow_array(
            pa.large_string(), offsets, utf8_bytes(self.values)
        ).cast(pa.string())


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into dictionary-encoded words.

    ``by_text`` holds each text's words as indices into ``spellings``, the distinct words. ``starts`` holds the
    offset of each word within its text, in code points.
    """

    by_text: RaggedArray
    spellings: RaggedArray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, is_word_char: np.ndarray) -> TokenizedTexts:
        """Split each text into words: maximal runs of characters for which ``is_word_char`` is True."""
        offsets = texts.offsets
        starts, ends = texts.stretches(is_word_char)
        unique_words, word_ids = RaggedArray(
            texts.values[is_word_char], ends - starts
        ).distinct()
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(
            RaggedArray(word_ids, counts),
            unique_words,
            starts - np.repeat(offsets[:-1], counts),
        )

    @classmethod
    def folded(
        cls, texts: RaggedArray, normalize: Callable[[str], int]
    ) -> TokenizedTexts:
        """Split after ``normalize`` maps each character to one code point (0 for separators), preserving offsets."""
        code_points = map_code_points(texts.values, normalize)
        return cls.of(RaggedArray(code_points, texts.lengths), code_points > 0)

    @classmethod
    def between_spaces(cls, texts: RaggedArray) -> TokenizedTexts:
        """Split on ASCII whitespace: space, and tab through carriage return."""
        code_points = texts.values
        return cls.of(
            texts,
            (code_points != ord(" "))
            & ((code_points < ord("\t")) | (code_points > ord("\r"))),
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.spellings.lengths[self.by_text.values]


def map_code_points(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map each code point through ``func``, calling it once per distinct character."""
    lookup = np.bincount(code_points).astype(np.int32)
    unique_code_points = np.flatnonzero(lookup)
    lookup[unique_code_points] = [
        func(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup[code_points]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the window of ``width`` values starting at each position. The last windows wrap around."""
    hashes = np.zeros(len(values), np.uint64)
    for shift in range(width):
        hashes = (hashes + np.roll(values, -shift).astype(np.uint64)) * np.uint64(
            0x9E3779B97F4A7C15
        )
    return hashes


def utf8_widths(code_points: np.ndarray) -> np.ndarray:
    return (
        np.int8(1)
        + (code_points > 0x7F)
        + (code_points > 0x7FF)
        + (code_points > 0xFFFF)
    )


def utf8_bytes(code_points: np.ndarray) -> np.ndarray:
    return np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)


def _to_arrow_array(
    data_type: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
