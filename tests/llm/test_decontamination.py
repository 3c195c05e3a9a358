"""Test benchmark contamination detection against a brute-force n-gram search, using synthetic data."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.automaton import build_automaton
from daybook.llm.decontamination import with_contamination
from daybook.llm.runs import RaggedArray
from tests.comparing import collect_sorted_rows
from tests.llm.test_simhash import ASCII_LOWERCASE_TABLE
from tests.llm.texts import EDGE_CASE_TEXTS, prose, make_long_text
from tests.test_plans import get_query_plan

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force_search(text, items, window_words):
    matches = list(WORD_PATTERN.finditer((text or "").translate(ASCII_LOWERCASE_TABLE)))
    words = [match[0] for match in matches]
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall(
            (item_text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        size = min(window_words, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    span_starts, span_ends = (
        sorted(pos for pos in hit_positions if pos + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [
        (first, last + 1, matches[first].start(), matches[last].end())
        for first, last in zip(span_starts, span_ends)
    ]
    return (
        len(words),
        len(hit_positions),
        bool(hit_positions),
        sorted(map(str, matched_ids - {None})),
        spans,
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abc", max_size=5), max_size=8),
    st.lists(st.text("abcd", max_size=30), max_size=8),
)
def test_automaton_finds_all_matches_within_each_text(patterns, texts):
    pattern_array, text_array = (
        RaggedArray.of_texts(pa.array(strings, pa.string()))
        for strings in (patterns, texts)
    )
    prefixes = [text[: end + 1] for text in texts for end in range(len(text))]
    expected = {
        (end, pattern)
        for end, prefix in enumerate(prefixes)
        for pattern in patterns
        if prefix.endswith(pattern)
    }

    automaton, pattern_ids = build_automaton(
        pattern_array.values, pattern_array.offsets[:-1], pattern_array.lengths
    )

    actual = sorted(
        (end, patterns[pattern_id])
        for end, pattern_id in zip(*automaton.find(text_array))
    )
    assert actual == sorted((end, pattern) for end, pattern in expected if pattern)
    assert all(
        patterns[pattern_id] == pattern
        for pattern_id, pattern in zip(pattern_ids, patterns)
        if pattern
    )


def test_large_benchmark_needs_one_udf_pass_and_no_shuffle(frame, spark):
    rng = random.Random(0)
    items = [prose(rng, 60) for _ in range(6000)]
    assert sum(map(len, items)) > 2 * 2**20
    docs = frame(
        "doc_id bigint, text string",
        (0, f"0 {items[4321]} 0 {items[-1]}"),
        (1, prose(rng, 500)),
    )

    flagged_df = with_contamination(
        docs, spark.createDataFrame(pa.table({"item_id": range(6000), "text": items}))
    )

    assert (
        get_query_plan(flagged_df).count("ArrowEvalPython"),
        get_query_plan(flagged_df).count("Exchange"),
    ) == (1, 0)
    assert collect_sorted_rows(flagged_df, "doc_id", "item_ids") == [
        (0, ["4321", "5999"]),
        (1, []),
    ]


@pytest.mark.parametrize(
    "automaton_bytes", [130, 2**20], ids=["several automata", "one automaton"]
)
def test_contamination_matches_brute_force_search(frame, documents, automaton_bytes):
    rng = random.Random(0)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é", "É", "😀7"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [(n, make_random_text(rng.randint(2, 9))) for n in range(5, 17)] + [
        (1, None),
        (2, "?!"),
        (None, "one two"),
    ]
    items += items[:2]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng.randint(1, 60)) for _ in range(80)),
    ]

    benchmark = frame("item_id bigint, text string", *items)
    flagged_df = with_contamination(
        documents(texts), benchmark, window_words=4, automaton_bytes=automaton_bytes
    )

    actual = collect_sorted_rows(
        flagged_df, "doc_id", "n_words", "n_hit", "contaminated", "item_ids", "spans"
    )
    assert actual == [
        (doc_id, *brute_force_search(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]


def test_spans_at_end_of_long_text_use_original_offsets(frame, documents):
    benchmark = frame(
        "name string, question string, answer string",
        ("q1", "which way is up", "the other way"),
    )
    text = f"{make_long_text()} Which  way -- is UP? Unknown. THE other\nway."

    flagged_df = with_contamination(
        documents([text, "is up the other"]),
        benchmark,
        "text",
        "name",
        ["question", "answer"],
    )

    (_, item_ids, spans), (_, _, cross_field_spans) = collect_sorted_rows(
        flagged_df, "doc_id", "item_ids", "spans"
    )
    assert [text[span.start : span.end] for span in spans] == [
        "Which  way -- is UP",
        "THE other\nway",
    ]
    assert (item_ids, cross_field_spans) == (["q1"], [])


def test_empty_benchmark_flags_no_documents(frame, documents):
    flagged_df = with_contamination(
        documents(["a b", None]), frame("item_id bigint, text string")
    )
    assert collect_sorted_rows(flagged_df, "n_words", "contaminated") == [
        (0, False),
        (2, False),
    ]
