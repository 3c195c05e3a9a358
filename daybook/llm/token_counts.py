"""Exact token counting that skips BPE merging for pre-tokens known to encode to a single token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daybook.llm.frames import text_of, with_computed_columns
from daybook.llm.merging import merge
from daybook.llm.runs import RaggedArray
from daybook.llm.vocabulary import SPACE_MARK, Vocabulary, with_leading_space


def single_token_pieces(vocabulary: Vocabulary) -> RaggedArray:
    """Return the symbols of each piece whose text encodes to a single token on its own.

    Vocabulary membership is not enough, since higher-priority merges can make a piece unreachable, so BPE is run
    once on every piece. Pre-tokens are merged independently, so the result holds in any context.
    """
    piece_symbols = vocabulary.symbols(RaggedArray.of_texts(vocabulary.texts))
    return piece_symbols.take(
        np.flatnonzero(_merged_lengths(vocabulary, piece_symbols) == 1)
    )


def with_token_count(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size), ``n_tokens`` and ``n_whole`` (tokens counted without BPE merging).

    Counts match the SentencePiece library, excluding BOS and EOS tokens. Strings such as ``<s>`` are treated as
    ordinary text, and a null or empty text has zero bytes and zero tokens.
    """
    single_tokens = single_token_pieces(vocabulary).as_binary()

    def count_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        code_points = with_leading_space(RaggedArray.of_texts(texts))
        code_points.values[code_points.values == ord(SPACE_MARK)] = ord(" ")
        pre_tokens, pre_token_counts = vocabulary.pre_tokens(
            vocabulary.symbols(code_points)
        )
        distinct, indices = pre_tokens.distinct()
        is_single_token = pc.is_in(distinct.as_binary(), single_tokens).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(distinct), np.int64)
        token_counts[~is_single_token] = _merged_lengths(
            vocabulary, distinct.take(np.flatnonzero(~is_single_token))
        )
        by_text = RaggedArray(indices, pre_token_counts)
        return (
            pc.binary_length(texts),
            by_text.sums(token_counts[indices]),
            by_text.sums(is_single_token[indices]),
        )

    return with_computed_columns(
        docs,
        [text_of(text)],
        "n_bytes bigint, n_tokens bigint, n_whole bigint",
        count_tokens,
    )


def _merged_lengths(vocabulary: Vocabulary, pre_tokens: RaggedArray) -> np.ndarray:
    return pre_tokens.sums(merge(vocabulary, pre_tokens) != vocabulary.nothing)
