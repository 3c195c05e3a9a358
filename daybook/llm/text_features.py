"""Language-independent surface features of text, used as inputs to the quality classifier."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.frames import text_of, with_computed_columns
from daybook.llm.runs import RaggedArray, TokenizedTexts, map_code_points, window_hashes

# Each feature is the fraction of a text's words that have the named property.
FEATURES = (
    "no_letter",
    "all_capitals",
    "capitalised",
    "digit",
    "symbol",
    "exclamation",
    "full_stop",
    "comma",
    "piled_punctuation",
    "unprintable",
    "overlong",
    "same_as_previous",
    "same_as_second_previous",
    "starts_repeated_trigram",
)

(
    _LETTER,
    _CAPITAL,
    _DIGIT,
    _SYMBOL,
    _EXCLAMATION,
    _STOP,
    _COMMA,
    _QUOTE,
    _UNPRINTABLE,
) = _KINDS = range(9)
_PUNCTUATION = {
    "!?¡¿！？": _EXCLAMATION,
    ".…。": _STOP,
    ",;:，、": _COMMA,
    "'\"-()‘’“”„«»–—": _QUOTE,
}
_CATEGORIES = {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "C": _UNPRINTABLE}
_OVERLONG_WORD = 25

# Smoothing term added to each word count so that one unusual word does not dominate a very short text.
_PLAIN_WORDS = 8


def with_text_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``features``: one value from 0 to 1 for each entry in ``FEATURES``, or null if the text has no words."""
    return with_computed_columns(
        docs, [text_of(text)], "features array<float>", _compute_features
    )


def _compute_features(texts: pa.Array) -> list[pa.Array]:
    words = TokenizedTexts.between_spaces(RaggedArray.of_texts(texts))
    word_ids = words.by_text
    word_flags = {
        name: flags[word_ids.values]
        for name, flags in _spelling_features(words.spellings).items()
    }
    word_flags |= _repetition_features(word_ids)
    counts = np.column_stack([word_ids.sums(word_flags[name]) for name in FEATURES])
    ratios = (counts / (word_ids.lengths[:, None] + _PLAIN_WORDS)).astype(np.float32)
    has_words = word_ids.lengths > 0
    offsets = np.concatenate([[0], np.cumsum(has_words * len(FEATURES))])
    return [
        pa.ListArray.from_arrays(
            offsets, ratios[has_words].ravel(), mask=pa.array(~has_words)
        )
    ]


def _spelling_features(words: RaggedArray) -> dict[str, np.ndarray]:
    bin_indices = map_code_points(words.values, _classify_char) + words.owners * len(
        _KINDS
    )
    char_counts = (
        np.bincount(bin_indices, minlength=len(words) * len(_KINDS))
        .reshape(-1, len(_KINDS))
        .T
    )
    letter_counts = char_counts[_LETTER] + char_counts[_CAPITAL]
    return {
        "no_letter": letter_counts == 0,
        "all_capitals": (char_counts[_CAPITAL] > 1) & (char_counts[_LETTER] == 0),
        "capitalised": (char_counts[_CAPITAL] > 0) & (char_counts[_LETTER] > 0),
        "digit": char_counts[_DIGIT] > 0,
        "symbol": char_counts[_SYMBOL] > 0,
        "exclamation": char_counts[_EXCLAMATION] > 0,
        "full_stop": char_counts[_STOP] > 0,
        "comma": char_counts[_COMMA] > 0,
        "piled_punctuation": words.lengths - letter_counts - char_counts[_DIGIT] > 1,
        "unprintable": char_counts[_UNPRINTABLE] > 0,
        "overlong": words.lengths > _OVERLONG_WORD,
    }


def _repetition_features(word_ids: RaggedArray) -> dict[str, np.ndarray]:
    word_keys = word_ids.owners << 32 | word_ids.values
    position = np.arange(len(word_keys)) - np.repeat(
        word_ids.offsets[:-1], word_ids.lengths
    )
    remaining = np.repeat(word_ids.lengths, word_ids.lengths) - position
    return {
        "same_as_previous": (position >= 1) & (word_keys == np.roll(word_keys, 1)),
        "same_as_second_previous": (position >= 2)
        & (word_keys == np.roll(word_keys, 2)),
        "starts_repeated_trigram": (remaining >= 3)
        & pd.Index(window_hashes(word_keys, 3)).duplicated(),
    }


def _classify_char(character: str) -> int:
    if character.isupper():
        return _CAPITAL
    matches = (
        char_class
        for characters, char_class in _PUNCTUATION.items()
        if character in characters
    )
    return next(matches, _CATEGORIES.get(unicodedata.category(character)[0], _SYMBOL))
