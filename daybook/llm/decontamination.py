"""Detect benchmark questions and answers in a corpus, with one scan of each text and no shuffle.

Both sides are normalised the same way: A to Z are lower-cased, and a word is a run of ASCII letters, digits and
non-ASCII characters. Contamination is therefore detected regardless of case, punctuation and line breaks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from daybook.llm.automaton import NONE, WordAutomaton, build_automaton
from daybook.llm.frames import compute_struct, unused_column_name, text_of, with_fields
from daybook.llm.runs import RaggedArray, TokenizedTexts
from daybook.scratch import stage

WINDOW_WORDS = 10
AUTOMATON_BYTES = 16 * 2**20

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_MATCH_SCHEMA = f"n_words bigint, item_ids array<string>, spans {_SPANS_TYPE}"
_MATCH_FIELDS = ("n_words", "item_ids", "spans")
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Flag spans that match ``window_words`` consecutive words of a benchmark item, or all of a shorter item.

    ``item_text_cols`` lists the benchmark's text columns, such as question and answer; windows never span two
    columns. The added columns are:

    - ``n_words`` and ``n_hit``: the total and matched word counts; ``contaminated``: whether there is any match
    - ``item_ids``: the distinct IDs of the matched items, as sorted strings
    - ``spans``: the runs of matched words, as zero-based word offsets ``[first_word, end_word)`` and code point
      offsets ``[start, end)`` into the original text

    A null or empty text, on either side, has no words and matches nothing. An item with a null ID still matches but
    is not listed, and duplicate items count once. An empty benchmark flags nothing.

    The automaton is broadcast and takes 16 bytes per word of each window, about 20 times the size of the source
    prose. A benchmark larger than ``automaton_bytes`` is therefore sharded across several automata, which takes one
    scan per shard and gives the same result.
    """
    if window_words < 1:
        raise ValueError("a window must have at least one word")
    texts = explode(array(*map(text_of, item_text_cols)))
    items = benchmark.select(
        col(item_id_col).cast("string").alias("item"), texts.alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / automaton_bytes)

    def match_shard(shard_id: int) -> Column:
        shard = items.filter(
            pmod(xxhash64("item", "text"), lit(num_shards)) == shard_id
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(shard, window_words)
        )
        return compute_struct([text_of(text_col)], _MATCH_SCHEMA, partial(_scan, index))

    if num_shards == 1:
        docs = with_fields(docs, match_shard(0), _MATCH_FIELDS)
    else:
        digest = sha2(text_of(text_col), 256)
        temp_col = unused_column_name(docs)
        other_matches = _scan_distinct_texts(
            docs, digest, map(match_shard, range(1, num_shards))
        ).select(struct("*").alias(temp_col))
        joined = docs.join(other_matches, digest == col(temp_col).digest, "left")
        docs = with_fields(
            joined, _merge_matches(match_shard(0), col(temp_col)), _MATCH_FIELDS
        ).drop(temp_col)
    hit_count = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    summary = struct(
        hit_count.alias("n_hit"), (size("spans") > 0).alias("contaminated")
    )
    return with_fields(docs, summary, ["n_hit", "contaminated"])


def _build_index(
    items: pa.Table, window_words: int
) -> tuple[dict[str, int], tuple, pa.Array, np.ndarray]:
    """Return the vocabulary, the automaton over all windows, the item indices for each window, and the item IDs.

    These are plain containers, since executors without this package cannot deserialise its classes from a broadcast.
    """
    words = _tokenize(items["text"].combine_chunks())
    by_item = words.by_text
    row_indices = words.by_text.owners
    widths = np.minimum(by_item.lengths, window_words)[row_indices]
    starts = np.flatnonzero(
        np.arange(len(row_indices)) + widths <= by_item.offsets[1:][row_indices]
    )
    automaton, window_ids = build_automaton(by_item.values, starts, widths[starts])

    item_ids = items["item"].drop_null().unique().sort()
    item_indices = (
        pc.index_in(items["item"], item_ids)
        .fill_null(NONE)
        .to_numpy()[row_indices[starts]]
    )
    pairs = np.unique(
        (window_ids.astype(np.int64) << 32 | item_indices)[item_indices != NONE]
    )
    items_by_window = RaggedArray(
        (pairs & 0xFFFFFFFF).astype(np.int32),
        np.bincount(pairs >> 32, minlength=len(window_ids)),
    )
    vocabulary = {
        word: word_id
        for word_id, word in enumerate(words.spellings.as_texts().to_pylist())
    }
    return (
        vocabulary,
        tuple(automaton),
        items_by_window.as_lists(),
        item_ids.to_numpy(zero_copy_only=False),
    )


def _scan(
    index: Broadcast, texts: pa.Array
) -> tuple[np.ndarray, list[list[str]], pa.Array]:
    vocabulary, automaton_arrays, items_by_window, item_ids = index.value
    automaton = WordAutomaton(*automaton_arrays)
    words = _tokenize(texts)
    by_text = words.by_text
    offsets = words.by_text.offsets
    row_indices = words.by_text.owners
    batch_vocabulary = words.spellings.as_texts().to_numpy(zero_copy_only=False)
    word_ids = np.fromiter(
        map(vocabulary.get, batch_vocabulary, repeat(NONE)), np.int32
    )
    last_positions, window_ids = automaton.find(
        RaggedArray(word_ids[by_text.values], by_text.lengths)
    )

    matched_item_ids = [[]] * len(texts)
    pairs = np.unique(row_indices[last_positions] << 32 | window_ids)
    matched_rows, group_starts = np.unique(pairs >> 32, return_index=True)
    for row_index, matched_windows in zip(
        matched_rows, np.split(pairs & 0xFFFFFFFF, group_starts[1:])
    ):
        matched_item_ids[row_index] = item_ids[
            np.unique(items_by_window.take(matched_windows).flatten())
        ].tolist()

    starts, ends = by_text.stretches(
        by_text.covered(
            last_positions + 1 - automaton.lengths[window_ids], last_positions + 1
        )
    )
    row_offsets = offsets[row_indices[starts]]
    span_arrays = [
        starts - row_offsets,
        ends - row_offsets,
        words.starts[starts],
        (words.starts + words.lengths)[ends - 1],
    ]
    spans = pa.StructArray.from_arrays(span_arrays, _SPAN_FIELDS)
    return (
        by_text.lengths,
        matched_item_ids,
        pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.folded(RaggedArray.of_texts(texts), _normalize_char)


def _normalize_char(character: str) -> int:
    if not character.isascii():
        return ord(character)
    return ord(character.lower()) if character.isalnum() else 0


def _scan_distinct_texts(
    docs: DataFrame, digest: Column, scans: Iterable[Column]
) -> DataFrame:
    """What the scans find, once per different text with a hit. They run in turn, so a worker holds one automaton."""
    scan_results = (
        docs.select(digest.alias("digest"), inline(array(matches))) for matches in scans
    )
    hits = reduce(
        DataFrame.union,
        (stage(df.filter(size("spans") > 0).distinct()) for df in scan_results),
    )
    return hits.groupBy("digest").agg(
        *(flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans"))
    )


def _merge_matches(matches: Column, other_matches: Column) -> Column:
    """The findings of one automaton with those of the ``others``, which are null if they found nothing."""

    def concat_field(name: str) -> Column:
        return concat(matches[name], coalesce(other_matches[name], array()))

    def merge_span(spans: Column, span: Column) -> Column:
        last = try_element_at(spans, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(spans, 1, size(spans) - 1), extended)
        return when(last.end_word >= span.first_word, merged).otherwise(
            array_append(spans, span)
        )

    spans = aggregate(
        sort_array(concat_field("spans")), array().cast(_SPANS_TYPE), merge_span
    )
    item_ids = sort_array(array_distinct(concat_field("item_ids")))
    return struct(
        matches.n_words.alias("n_words"),
        item_ids.alias("item_ids"),
        spans.alias("spans"),
    )
