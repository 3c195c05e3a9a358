"""Test suffix arrays against a naive suffix sort, and repetition rules against brute-force n-gram counts."""

import os
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from daybook.llm.repetition import RepetitionLimits, with_repetition_verdict
from daybook.llm.runs import RaggedArray
from daybook.llm.suffix_arrays import maximal_repeats, suffix_array
from tests.comparing import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, junk, prose, make_long_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_repeated_ngram_starts(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]


def compute_reference_metrics(text):
    text = text or ""
    matches = list(WORD_PATTERN.finditer(text))
    words = [match[0] for match in matches]
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    repeat_positions = {
        start + step
        for start in find_repeated_ngram_starts(words, 5)
        for step in range(5)
    }
    span_starts, span_ends = (
        sorted(pos for pos in repeat_positions if pos + step not in repeat_positions)
        for step in (-1, 1)
    )
    longest_repeat = (
        next(
            n
            for n in range(5, len(words) + 6)
            if not find_repeated_ngram_starts(words, n)
        )
        - 1
    )
    word_chars = sum(map(len, words))
    repeat_chars = sum(len(words[pos]) for pos in repeat_positions)
    base_failed = len(words) < 10 or 100 * len(repeat_positions) > 20 * len(words)
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(line in lines[:index] for index, line in enumerate(lines)),
        "n_repeat_words": len(repeat_positions),
        "repeat_chars": repeat_chars,
        "longest_repeat": longest_repeat if repeat_positions else 0,
        "repeat_spans": [
            (matches[first].start(), matches[last].end())
            for first, last in zip(span_starts, span_ends)
        ],
        "base_failed": base_failed,
        "kept": not base_failed
        and 5 * repeat_chars <= word_chars
        and longest_repeat <= RepetitionLimits.longest_repeat_words,
    }


@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    symbols = [*symbols, 0]
    suffix_starts, lcp = suffix_array(np.array(symbols))

    suffixes = [symbols[start:] for start in suffix_starts]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_repeats_are_maximal_and_do_not_cross_sequence_boundaries():
    texts = ["xabcyabczab", "", "abc", "aaaa"]
    joined = "".join(texts)
    starts, lengths = maximal_repeats(
        RaggedArray(np.array([*map(ord, joined)]), np.array([*map(len, texts)]))
    )

    actual = [
        (start, joined[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    assert actual == [(1, "abc"), (5, "abc"), (9, "ab"), (14, "aaa"), (15, "aaa")]


def test_metrics_and_verdicts_match_reference_implementation(documents):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "😀\n", "<b>\t", "a  "], k=rng.randint(1, 90)))
        for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *random_texts[:5],
        *(make_text(rng, 60) for make_text in [prose, junk] * 10),
        make_long_text(),
    ]

    for row in with_repetition_verdict(documents(texts)).collect():
        assert row.asDict() == {
            "doc_id": row.doc_id,
            "text": texts[row.doc_id],
            **compute_reference_metrics(row.text),
        }


def test_limits_apply_independently_and_are_inclusive(documents):
    def make_text(repeated_words, n_filler_words):
        return " ".join(
            [
                *repeated_words,
                *(f"f{n:03d}" for n in range(n_filler_words)),
                *repeated_words,
            ]
        )

    short_words = [f"r{n:03d}" for n in range(31)]
    long_words = [f"{n}" * 30 for n in range(5)]
    texts = [
        make_text(short_words[:5], 40),
        make_text(short_words[:5], 39),
        make_text(long_words, 100),
        make_text(short_words[:30], 900),
        make_text(short_words, 900),
    ]

    result_df = with_repetition_verdict(
        documents(texts), RepetitionLimits(longest_repeat_words=30)
    )

    verdicts = [
        row[1:]
        for row in collect_sorted_rows(result_df, "doc_id", "base_failed", "kept")
    ]
    assert verdicts == [
        (False, True),
        (True, False),
        (False, False),
        (False, True),
        (False, False),
    ]
