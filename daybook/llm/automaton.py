"""An Aho-Corasick automaton (1975) over word IDs, stored in flat arrays at 16 bytes per state."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from daybook.llm.runs import RaggedArray

# Sentinel for an out-of-vocabulary word, or for no matching phrase.
NONE = -1

# Chunk size as a multiple of the longest phrase, so the overlap between chunks is a small share of the work.
_LANE_PHRASES = 6


class WordAutomaton(NamedTuple):
    """Finds all occurrences of many phrases, including overlapping ones, in a single pass over the texts.

    Each state is a phrase prefix, and state 0 is the empty prefix. ``moves`` is sorted and holds each state's
    incoming transition: its parent state and word ID, packed into one key. ``fallbacks`` holds its failure link
    (the longest proper suffix that is also a state), and ``endings`` the longest phrase that it ends with. For
    each phrase, ``shorter`` holds its output link (the next shorter phrase that it ends with), and ``lengths``
    its word count.
    """

    moves: np.ndarray
    fallbacks: np.ndarray
    endings: np.ndarray
    shorter: np.ndarray
    lengths: np.ndarray

    def find(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat position of the last word and the phrase ID for each match."""
        # An out-of-vocabulary word resets the state, so skip runs of known words that are shorter than every phrase.
        starts, ends = texts.stretches(texts.values != NONE)
        long_enough = ends - starts >= self.lengths.min(initial=len(texts.values) + 1)
        positions = np.flatnonzero(
            texts.covered(starts[long_enough], ends[long_enough])
        )
        boundaries = np.cumsum((ends - starts)[long_enough])
        states = self._walk(np.insert(texts.values[positions], boundaries, NONE))
        phrase_ids = self.endings[
            np.delete(states, boundaries + np.arange(len(boundaries)))
        ]
        matches = [np.empty((2, 0), np.int64)]
        while len(positions := positions[phrase_ids != NONE]):
            phrase_ids = phrase_ids[phrase_ids != NONE]
            matches.append(np.stack([positions, phrase_ids]))
            phrase_ids = self.shorter[phrase_ids]
        return tuple(np.hstack(matches))

    def _walk(self, words: np.ndarray) -> np.ndarray:
        """Return the state after each word.

        A state never depends on more words than the longest phrase has. The input can therefore be split into
        chunks that overlap by that many words and are processed in lockstep.
        """
        overlap = int(self.lengths.max(initial=1))
        chunk_size = _LANE_PHRASES * overlap
        starts = np.arange(0, len(words), chunk_size)
        padded = np.pad(words, (overlap, chunk_size), constant_values=NONE)
        states = np.zeros((1 + overlap + chunk_size, len(starts)), np.int32)
        for step in range(overlap + chunk_size):
            states[step + 1] = _advance(
                self.moves, self.fallbacks, states[step], padded[starts + step]
            )
        return states[-chunk_size:].T.ravel()[: len(words)]


def build_automaton(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[WordAutomaton, np.ndarray]:
    """Build an automaton for the possibly overlapping slices of ``words`` given by ``starts`` and ``lengths``.

    Also returns the ID under which each phrase is reported. Duplicates share an ID, and an empty phrase gets ``NONE``.
    """
    transitions = np.full(1, -1, np.int64)
    failure_links = np.zeros(1, np.int32)
    outputs = np.full(1, NONE, np.int32)
    states = np.zeros(len(starts), np.int32)
    # Build breadth-first, so the shallower state that a failure link points to is already complete.
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > depth)
        new_keys, inverse = np.unique(
            _pack_transition_keys(states[active], words[starts[active] + depth]),
            return_inverse=True,
        )
        states[active] = len(transitions) + inverse
        suffixes = _advance(
            transitions,
            failure_links,
            failure_links[new_keys >> 32],
            new_keys & 0xFFFFFFFF,
        )
        transitions = np.append(transitions, new_keys)
        failure_links = np.append(failure_links, suffixes)
        outputs = np.append(outputs, outputs[suffixes])
        complete = np.flatnonzero(lengths == depth + 1)
        outputs[states[complete]] = complete
    output_links = outputs[failure_links[states]]
    return (
        WordAutomaton(
            transitions, failure_links, outputs, output_links, lengths.astype(np.int32)
        ),
        outputs[states],
    )


def _advance(
    transitions: np.ndarray,
    failure_links: np.ndarray,
    states: np.ndarray,
    words: np.ndarray,
) -> np.ndarray:
    """Advance each state by its word, following failure links until a transition matches or the root has none."""
    next_states = np.zeros(len(states), np.int32)
    pending = np.flatnonzero(words != NONE)
    states = states[pending]
    while len(pending):
        keys = _pack_transition_keys(states, words[pending])
        # Binary searches for sorted keys follow similar paths, which improves CPU cache locality.
        order = np.argsort(keys)
        pending = pending[order]
        states = states[order]
        keys = keys[order]
        nearest = np.searchsorted(transitions, keys, "right") - 1
        found = transitions[nearest] == keys
        next_states[pending[found]] = nearest[found]
        retry = ~found & (states > 0)
        pending = pending[retry]
        states = failure_links[states[retry]]
    return next_states


def _pack_transition_keys(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | words
