"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and lossless decoding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from daybook.llm.frames import text_of, with_computed_columns
from daybook.llm.merging import Dropout, merge
from daybook.llm.runs import RaggedArray
from daybook.llm.vocabulary import Vocabulary, with_leading_space

DROPOUT = 0.1


def with_piece_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = DROPOUT,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, their count ``n_pieces``, and ``lossless``: whether the ids decode to the original text.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of ``seed``, the row's ``key``, the
    position in the text and the piece. A word's segmentation therefore varies by position and seed, but a row's
    output is deterministic across partitions, retries and duplicate rows. Null keys are treated like any other
    key. A null or empty text produces no pieces.

    Without dropout the ids match the SentencePiece library, with one exception: the library converts U+2581 in a
    text to a space, whereas this encoder preserves it using byte fallback.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")

    def encode_batch(
        texts: pa.Array, row_keys: pa.Array
    ) -> tuple[pa.Array, np.ndarray, pa.Array]:
        symbols = vocabulary.symbols(with_leading_space(RaggedArray.of_texts(texts)))
        keys = np.repeat(
            row_keys.to_numpy() - symbols.offsets[:-1], symbols.lengths
        ) + np.arange(len(symbols.values))
        pre_tokens, _ = vocabulary.pre_tokens(symbols)
        pieces = merge(
            vocabulary,
            pre_tokens,
            Dropout(dropout, keys.view(np.uint64)) if dropout else None,
        )
        starts = np.flatnonzero(pieces != vocabulary.nothing)
        ids = RaggedArray(
            pieces[starts], np.diff(np.searchsorted(starts, symbols.offsets))
        )
        return (
            ids.as_lists(),
            ids.lengths,
            pc.equal(pa.array(_decode(vocabulary, ids), texts.type), texts),
        )

    inputs = [text_of(text), xxhash64(lit(seed).cast("bigint"), key)]
    return with_computed_columns(
        docs,
        inputs,
        "piece_ids array<int>, n_pieces bigint, lossless boolean",
        encode_batch,
    )


def with_decoded_text(
    df: DataFrame, vocabulary: Vocabulary, piece_ids: str = "piece_ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from the piece ids.

    An empty or null list decodes to an empty string, and control pieces produce no output. The unknown piece, null
    or out-of-vocabulary ids, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> list[list[str]]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > vocabulary.nothing), vocabulary.nothing, ids)
        return [
            _decode(
                vocabulary,
                RaggedArray(ids, id_lists.value_lengths().fill_null(0).to_numpy()),
            )
        ]

    return with_computed_columns(df, [col(piece_ids)], "decoded string", decode_batch)


def _decode(vocabulary: Vocabulary, ids: RaggedArray) -> list[str]:
    piece_bytes = pa.LargeListArray.from_arrays(
        ids.offsets, vocabulary.surfaces.take(ids.values)
    )
    joined = pc.binary_join(piece_bytes, pa.scalar(b"", pa.large_binary()))
    return [
        content.removeprefix(b" ").decode(errors="replace")
        for content in joined.to_pylist()
    ]
