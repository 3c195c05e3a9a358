"""Byte-pair encoding (BPE) merges, driven by a priority queue of candidate pairs.

Each pre-token has a queue of the adjacent pairs that form a piece. The best-ranked pair is popped, leftmost first
on ties, and merged unless dropout skips it. Each merge enqueues the pairs the new piece forms with its two neighbours.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from daybook.llm.runs import RaggedArray
from daybook.llm.vocabulary import Vocabulary

# Upper bounds of the length buckets merged in lockstep, one candidate per pre-token. Longer pre-tokens each use a heap.
_WIDTHS = (1, 2, 3, 4, 6, 8, 10, 12, 16, 24, 64)
_MAX_VECTORIZED_BATCH = 2**15
_ALL_BITS = 2**64 - 1


@dataclass(frozen=True)
class Dropout:
    """Skips a fraction ``rate`` of candidate merges, based on a hash of the merged piece and its first symbol's key."""

    rate: float
    keys: np.ndarray

    def skips(
        self, keys: np.ndarray | int, pieces: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether to skip each merge. Accepts unsigned arrays or Python ints. Uses the SplitMix64 constants."""
        hashed = ((keys ^ (pieces << 40)) * 0x9E3779B97F4A7C15) & _ALL_BITS
        hashed = ((hashed ^ (hashed >> 30)) * 0xBF58476D1CE4E5B9) & _ALL_BITS
        hashed = ((hashed ^ (hashed >> 27)) * 0x94D049BB133111EB) & _ALL_BITS
        return hashed >> 32 < round(self.rate * 2**32)


def merge(
    vocabulary: Vocabulary, pre_tokens: RaggedArray, dropout: Dropout | None = None
) -> np.ndarray:
    """Return the piece starting at each symbol, or ``vocabulary.nothing`` if it was merged into an earlier piece."""
    pieces = pre_tokens.values.copy()
    starts = pre_tokens.offsets[:-1]
    lengths = pre_tokens.lengths
    for prev_width, width in pairwise(_WIDTHS):
        bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        for batch_start in range(0, len(bucket), _MAX_VECTORIZED_BATCH):
            idx = bucket[batch_start : batch_start + _MAX_VECTORIZED_BATCH]
            _merge_vectorized(vocabulary, pieces, starts[idx], lengths[idx], dropout)
    for idx in np.flatnonzero(lengths > _WIDTHS[-1]):
        _merge_with_heap(
            vocabulary, pieces, slice(starts[idx], starts[idx] + lengths[idx]), dropout
        )
    return pieces


def _merge_vectorized(
    vocabulary: Vocabulary,
    pieces: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    dropout: Dropout | None,
) -> None:
    """Merge a batch in place. Each pre-token is a grid column padded at both ends; queue entries pack (rank, cell)."""
    batch_size = len(starts)
    sentinel = vocabulary.nothing
    row_offsets = np.arange(-1, lengths.max() + 1)[:, None]
    positions = (starts + row_offsets).ravel()
    valid_cells = np.flatnonzero((row_offsets >= 0) & (row_offsets < lengths))
    grid = np.full(len(positions), sentinel, np.int32)
    grid[valid_cells] = pieces[positions[valid_cells]]
    next_idx = np.arange(batch_size, len(grid) + batch_size)
    prev_idx = np.arange(-batch_size, len(grid) - batch_size)
    priorities = vocabulary.ranks << 32
    queue = np.full(len(grid), priorities[sentinel])
    pair_pieces = np.empty_like(grid)

    candidates = np.flatnonzero((row_offsets >= 0) & (row_offsets < lengths - 1))
    while True:
        pair_pieces[candidates] = merged_ids = vocabulary.products(
            grid[candidates], grid[next_idx[candidates]]
        )
        queue[candidates] = priorities.take(merged_ids) | candidates
        best = queue.reshape(-1, batch_size).min(axis=0)
        left = best[best < priorities[sentinel]] & 0xFFFFFFFF
        if not len(left):
            break
        queue[left] = priorities[sentinel]
        if dropout:
            left = left[
                ~dropout.skips(
                    dropout.keys[positions[left]], pair_pieces[left].astype(np.uint64)
                )
            ]
        right = next_idx[left]
        grid[left], grid[right], queue[right] = (
            pair_pieces[left],
            sentinel,
            priorities[sentinel],
        )
        next_idx[left] = successors = next_idx[right]
        prev_idx[successors] = left
        predecessors = prev_idx[left]
        candidates = np.concatenate(
            [
                predecessors[predecessors >= batch_size],
                left[grid[successors] != sentinel],
            ]
        )
    pieces[positions[valid_cells]] = grid[valid_cells]


def _merge_with_heap(
    vocabulary: Vocabulary, pieces: np.ndarray, span: slice, dropout: Dropout | None
) -> None:
    """Merge one pre-token in place using a heap with lazy deletion: stale entries are skipped when popped.

    A pre-token may span a whole text, so entries pack (rank, position) into an int and other state uses flat arrays.
    """
    sentinel = vocabulary.nothing
    ranks = vocabulary.ranks.data
    lookup_merge = cache(vocabulary.product)
    symbols = np.pad(pieces[span], 1, constant_values=sentinel).data
    next_idx, prev_idx = (
        np.arange(shift, len(symbols) + shift, dtype=np.int32).data for shift in (1, -1)
    )
    heap = []
    pair_pieces = np.full(len(symbols), sentinel, np.int32).data

    def push_candidate(left: int) -> None:
        pair_pieces[left] = merged_id = lookup_merge(
            symbols[left], symbols[next_idx[left]]
        )
        if merged_id != sentinel:
            heapq.heappush(heap, ranks[merged_id] << 32 | left)

    for left in range(1, len(symbols) - 2):
        push_candidate(left)
    while heap:
        rank, left = divmod(heapq.heappop(heap), 2**32)
        merged_id, right = pair_pieces[left], next_idx[left]
        if (
            ranks[merged_id] != rank
            or dropout
            and dropout.skips(dropout.keys.item(span.start + left - 1), merged_id)
        ):
            continue
        symbols[left], symbols[right], pair_pieces[right] = (
            merged_id,
            sentinel,
            sentinel,
        )
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
        push_candidate(prev_idx[left])
        push_candidate(left)
    pieces[span] = symbols[1:-1]
