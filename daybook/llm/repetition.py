"""Quality filters for repetitive text, computed with a word-level suffix array of each text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from daybook.llm.frames import text_of, with_computed_columns, with_fields
from daybook.llm.runs import RaggedArray, TokenizedTexts
from daybook.llm.suffix_arrays import maximal_repeats

SYMBOLS = "#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "repeat_chars bigint, longest_repeat bigint, repeat_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Inclusive filter limits. A repeat is a sequence of at least ``repeat_words`` words that occurs twice in a text.

    The limit on the longest repeat is the length at which Lee et al. (2022) treat a passage as a duplicate.
    """

    repeat_words: int = 5
    least_words: int = 10
    repeated_word_percent: int = 20
    covered_char_percent: int = 20
    longest_repeat_words: int = 50


def with_repetition_verdict(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(), text: str = "text"
) -> DataFrame:
    """Add repetition metrics and filter flags. Words are split on ASCII whitespace and compared verbatim.

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, their code points, and characters in ``SYMBOLS``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words`` and ``repeat_chars``: size of the union of all repeats, including first occurrences
    - ``repeat_spans``: that union as zero-based code point ranges, ``start`` inclusive and ``end`` exclusive
    - ``longest_repeat``: length of the longest repeat in words, or 0 if there is none
    - ``base_failed``: the text has too few words, or too many of them are repeated
    - ``kept``: the base checks pass, and both character coverage and the longest repeat are within their limits

    A null or empty text gets 0 for every metric and fails the minimum word count.
    """
    metrics_df = with_computed_columns(
        docs,
        [text_of(text)],
        _METRICS_SCHEMA,
        lambda texts: _compute_metrics(texts, limits.repeat_words),
    )
    exceeds_word_ratio = 100 * col(
        "n_repeat_words"
    ) > limits.repeated_word_percent * col("n_words")
    base_failed = (col("n_words") < limits.least_words) | exceeds_word_ratio
    exceeds_char_ratio = 100 * col("repeat_chars") > limits.covered_char_percent * col(
        "word_chars"
    )
    passes_filter = (
        ~base_failed
        & ~exceeds_char_ratio
        & (col("longest_repeat") <= limits.longest_repeat_words)
    )
    flags = struct(base_failed.alias("base_failed"), passes_filter.alias("kept"))
    return with_fields(metrics_df, flags, ["base_failed", "kept"])


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> list:
    words = TokenizedTexts.between_spaces(RaggedArray.of_texts(texts))
    by_text = words.by_text
    word_lengths = words.lengths
    symbol_counts = words.spellings.sums(
        np.isin(words.spellings.values, list(map(ord, SYMBOLS)))
    )

    starts, repeat_lengths = maximal_repeats(by_text)
    starts = starts[repeat_lengths >= min_repeat_words]
    repeat_lengths = repeat_lengths[repeat_lengths >= min_repeat_words]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, by_text.owners[starts], repeat_lengths)
    in_repeat = by_text.covered(starts, starts + repeat_lengths)

    span_starts, span_ends = by_text.stretches(in_repeat)
    spans = pa.StructArray.from_arrays(
        [words.starts[span_starts], (words.starts + word_lengths)[span_ends - 1]],
        ["start", "end"],
    )
    return [
        by_text.lengths,
        by_text.sums(word_lengths),
        by_text.sums(symbol_counts[by_text.values]),
        [
            _count_duplicate_lines(content)
            for content in texts.cast(pa.large_binary()).to_pylist()
        ],
        by_text.sums(in_repeat),
        by_text.sums(in_repeat * word_lengths),
        longest_repeat,
        pa.ListArray.from_arrays(np.searchsorted(span_starts, by_text.offsets), spans),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
