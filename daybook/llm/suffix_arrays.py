"""Batched suffix array construction by prefix doubling (Manber and Myers, 1993)."""

from __future__ import annotations

import numpy as np

from daybook.llm.runs import RaggedArray


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each suffix with its predecessor.

    The last symbol must be unique. Each pass sorts only the suffixes that are still tied, doubling the prefix
    length compared. A suffix's rank is the index of the first suffix in its tie group.
    """
    size = len(symbols)
    order, tied = np.arange(size), np.arange(size)
    ranks, rank_history = np.zeros(size, np.int64), []
    split_level = np.zeros(size, np.int8)
    keys = symbols
    while len(tied):
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = order[tied][sort_indices]
        is_group_start = np.diff(keys[sort_indices], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        rank_history.append(ranks.astype(np.int32))
        split_level[tied[~is_group_start]] = len(rank_history)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            ranks[order[tied]] * size
            + ranks[order[tied] + 2 ** (len(rank_history) - 1)]
        )

    # Equal ranks after pass k imply 2**k matching symbols, so each LCP length is computed one bit at a time.
    lcp = np.zeros(size, np.int64)
    for level, ranks in reversed(list(enumerate(rank_history))):
        indices = np.flatnonzero(split_level > level)
        matches = (
            ranks[order[indices] + lcp[indices]]
            == ranks[order[indices - 1] + lcp[indices]]
        )
        lcp[indices[matches]] += 2**level
    return order, lcp


def maximal_repeats(sequences: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat start offsets (ascending) and lengths of all substrings that repeat within their own sequence
    and are not contained in a longer repeat. Occurrences may overlap.

    Suffixes that share a prefix form an interval of the suffix array. A suffix's innermost interval corresponds to
    the larger of its LCPs with its two neighbours, which is the longest repeat starting at that offset. The repeat
    can be extended to the left only if the one at the previous offset is longer.
    """
    # Give each sequence a disjoint alphabet and a sentinel so that common prefixes never cross sequence boundaries.
    alphabet_size = int(sequences.values.max(initial=0)) + 2
    symbols = sequences.owners * alphabet_size + sequences.values + 1
    ends = sequences.offsets[1:]
    order, lcp = suffix_array(
        np.insert(symbols, ends, np.arange(len(sequences)) * alphabet_size)
    )
    repeat_lengths = np.zeros(len(order), np.int64)
    repeat_lengths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    repeat_lengths = np.delete(repeat_lengths, ends + np.arange(len(sequences)))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]
