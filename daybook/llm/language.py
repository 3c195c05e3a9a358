"""Language identification using word frequencies with n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is scored by the mean
log frequency of its known character 4-grams, backing off to 3-grams and so on down to unigrams. The language with
the highest total score is predicted. A word is a lowercased sequence of letters and combining marks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, log, log2

from daybook.llm.frames import slice_by_size, text_of, with_computed_columns
from daybook.llm.runs import RaggedArray, TokenizedTexts, map_code_points, window_hashes
from daybook.scratch import cached

UNDETERMINED = "und"
MODEL_SIZE = 400_000

# Feature orders in backoff sequence: 0 means whole words, any other value is an n-gram length.
_WORD, _LONGEST_GRAM = 0, 4
_ORDERS = (_WORD, *range(_LONGEST_GRAM, 0, -1))

# A feature missing from a language is treated as this many times rarer than the rarest feature of any language.
_ABSENCE_PENALTY = 10
_BANDS_PER_DOUBLING = 4
_COUNTS_PER_BATCH = 2**15


@dataclass(frozen=True)
class _Frequencies:
    """The vocabulary of one order, with each language's feature indices and gains over the missing-feature score."""

    features: pa.Array | pd.Index
    gains: list[tuple[np.ndarray, np.ndarray]]

    def of_language(self, language_idx: int) -> np.ndarray:
        feature_ids, gains = self.gains[language_idx]
        return np.bincount(feature_ids, gains, len(self.features))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier. ``coverage`` is each language's expected fraction of known 4-grams in new text."""

    languages: tuple[str, ...]
    frequencies: dict[int, _Frequencies]
    coverage: np.ndarray


def fit_language_model(
    docs: DataFrame, language: str = "lang", text: str = "text", size: int = MODEL_SIZE
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of all rows with a language label. Rows are not deduplicated.

    The model is shipped to every task, so it is capped at ``size`` frequencies, split evenly across languages and
    orders, keeping the most frequent features. Pruned words back off to their n-grams, like unseen words.
    If no labelled row contains a letter, the model has no languages.
    """
    labelled_df = docs.where(col(language).isNotNull()).select(
        col(language).cast("string"), text_of(text)
    )
    partial_counts = labelled_df.toDF("language", "text").mapInArrow(
        _count_features, "language string, order int, feature string, n long"
    )
    counts = partial_counts.groupBy("language", "order", "feature").agg(
        F.sum("n").alias("n")
    )
    with cached(
        counts.withColumn("band", floor(log2("n") * _BANDS_PER_DOUBLING))
    ) as counts:
        # A histogram of a few hundred frequency bands per language gives the cutoff without sorting the vocabulary.
        bands = counts.groupBy("language", "order", "band").agg(
            count("*").alias("features"), F.sum("n").alias("n")
        )
        bands = bands.toArrow().to_pandas().sort_values("band", ascending=False)
        languages = tuple(sorted(set(bands["language"])))
        by_order = bands.groupby(["language", "order"])
        bands["total"] = by_order["n"].transform("sum")
        within_budget = (
            by_order["features"].cumsum() * len(languages) * len(_ORDERS) <= size
        )
        top_bands = pa.Table.from_pandas(
            bands.loc[within_budget, ["language", "order", "band", "total"]],
            preserve_index=False,
        )
        top_bands = docs.sparkSession.createDataFrame(
            top_bands, "language string, order int, band long, total long"
        )
        top_counts = counts.join(broadcast(top_bands), ["language", "order", "band"])
        frequencies_df = top_counts.select(
            "language",
            "order",
            "feature",
            log(col("n") / col("total")).alias("log_frequency"),
        )
        table = frequencies_df.toArrow()
    frequencies = {
        order: _build_frequencies(
            table.filter(pc.field("order") == order), order, languages
        )
        for order in _ORDERS
    }
    # Singletons estimate the probability of unseen features (Good, 1953), so exclude them from coverage.
    recurring = bands[
        within_budget & (bands["order"] == _LONGEST_GRAM) & (bands["band"] > 0)
    ]
    coverage = (
        (recurring["n"] / recurring["total"]).groupby(recurring["language"]).sum()
    )
    return LanguageModel(
        languages,
        frequencies,
        coverage.reindex(list(languages), fill_value=0).to_numpy(float),
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, plus ``score`` and ``familiarity``, both in [0, 1].

    ``score`` is the confidence relative to the other trained languages, so it can be high for an unsupported language.
    Use ``familiarity`` to detect that case: it is the fraction of the text's words known to the model, as whole words
    or by their 4-grams, relative to the expected coverage of the predicted language.

    Null texts and texts without letters get ``und`` and 0 for both metrics, as do all texts if the model has no
    languages. Ties are broken alphabetically, and the confidence is split between the tied languages. All languages
    tie on an unknown script.
    """
    output_schema = "lang_pred string, score double, familiarity double"
    return with_computed_columns(
        docs, [text_of(text)], output_schema, partial(_identify_languages, model)
    )


def _identify_languages(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not model.languages:
        return (
            np.full(len(texts), UNDETERMINED, object),
            np.zeros(len(texts)),
            np.zeros(len(texts)),
        )
    words = _tokenize(texts)
    matches = list(_match_features(model, words.spellings))
    match_counts = sum(
        np.bincount(word_ids, minlength=len(words.spellings))
        for _, word_ids, _ in matches
    )
    scores = np.zeros((len(model.languages), len(texts)))
    for language_idx in range(len(model.languages)):
        gains = sum(
            np.bincount(
                word_ids,
                frequencies.of_language(language_idx)[feature_ids],
                len(words.spellings),
            )
            for frequencies, word_ids, feature_ids in matches
        )
        scores[language_idx] = words.by_text.sums(
            (gains / np.maximum(match_counts, 1))[words.by_text.values]
        )

    # Words in a text are not independent, so confidence grows only with the square root of the word count.
    margins = (scores - scores.max(axis=0)) / np.sqrt(
        np.maximum(words.by_text.lengths, 1)
    )
    letter_counts = words.spellings.sums(
        map_code_points(words.spellings.values, str.isalpha)
    )
    has_letters = words.by_text.sums(letter_counts[words.by_text.values]) > 0
    best_idx = scores.argmax(axis=0)
    predictions = np.where(
        has_letters, np.array(model.languages, object)[best_idx], UNDETERMINED
    )
    familiarity = _familiarity(
        words, *(word_ids for _, word_ids, _ in matches[:2]), model.coverage[best_idx]
    )
    return (
        predictions,
        has_letters / np.exp(margins).sum(axis=0),
        has_letters * familiarity,
    )


def _familiarity(
    words: TokenizedTexts,
    known_word_ids: np.ndarray,
    ngram_word_ids: np.ndarray,
    coverage: np.ndarray,
) -> np.ndarray:
    """Compute familiarity with add-one smoothing, so a single unknown word does not make a text look foreign."""
    ngram_counts = np.maximum(words.spellings.lengths + 3 - _LONGEST_GRAM, 1)
    known_fractions = (
        np.bincount(ngram_word_ids, minlength=len(ngram_counts)) / ngram_counts
    )
    known_fractions[known_word_ids] = 1
    known_counts = words.by_text.sums(known_fractions[words.by_text.values])
    return np.minimum((known_counts + 1) / (coverage * words.by_text.lengths + 1), 1)


def _match_features(
    model: LanguageModel, unique_words: RaggedArray
) -> Iterator[tuple[_Frequencies, np.ndarray, np.ndarray]]:
    """Yield each order's frequencies and matching word and feature ids, skipping words matched by an earlier order."""
    is_unmatched = np.ones(len(unique_words), bool)
    for order in _ORDERS:
        frequencies = model.frequencies[order]
        if order == _WORD:
            word_ids = np.arange(len(unique_words))
            feature_ids = (
                pc.index_in(unique_words.as_texts(), frequencies.features)
                .fill_null(-1)
                .to_numpy()
            )
        else:
            unmatched_ids = np.flatnonzero(is_unmatched)
            padded = _pad_words(unique_words.take(unmatched_ids))
            starts, word_ids = _ngram_starts(padded, order)
            word_ids = unmatched_ids[word_ids]
            feature_ids = frequencies.features.get_indexer(
                window_hashes(padded.values, order)[starts]
            )
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        is_unmatched[word_ids] = False
        yield frequencies, word_ids, feature_ids


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word and n-gram counts for each batch and language."""
    for batch in batches:
        for language in batch["language"].unique():
            row_indices = np.flatnonzero(pc.equal(batch["language"], language))
            chunks = slice_by_size(pc.binary_length(batch["text"]).take(row_indices))
            word_counts = _sum_counts(
                [
                    _word_counts(batch["text"].take(row_indices[chunk]))
                    for chunk in chunks
                ]
            )
            for order in _ORDERS if len(word_counts) else ():
                ngram_counts = (
                    _ngram_counts(word_counts[chunk], order)
                    for chunk in slice_by_size(pc.binary_length(word_counts["feature"]))
                )
                counts = (
                    word_counts if order == _WORD else _sum_counts(list(ngram_counts))
                )
                key_columns = [
                    pa.repeat(value, len(counts))
                    for value in (language, pa.scalar(order, pa.int32()))
                ]
                table = pa.table(
                    [*key_columns, *counts.columns],
                    ["language", "order", "feature", "n"],
                )
                yield from table.to_batches(_COUNTS_PER_BATCH)
        pa.default_memory_pool().release_unused()


def _word_counts(texts: pa.Array) -> pa.Table:
    words = _tokenize(texts)
    return pa.table(
        {"feature": words.spellings.as_texts(), "n": np.bincount(words.by_text.values)}
    )


def _ngram_counts(word_counts: pa.Table, order: int) -> pa.Table:
    padded = _pad_words(RaggedArray.of_texts(word_counts["feature"].combine_chunks()))
    starts, word_ids = _ngram_starts(padded, order)
    ngram_ids, unique_hashes = pd.factorize(window_hashes(padded.values, order)[starts])
    example_starts = np.zeros(len(unique_hashes), np.int64)
    example_starts[ngram_ids] = starts
    ngrams = RaggedArray(
        padded.values[example_starts[:, None] + np.arange(order)].ravel(),
        np.full(len(unique_hashes), order),
    )
    counts = np.bincount(ngram_ids, word_counts["n"].to_numpy()[word_ids]).astype(
        np.int64
    )
    return pa.table({"feature": ngrams.as_texts(), "n": counts})


def _sum_counts(counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(counts)
        .group_by("feature", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return pa.table({"feature": totals["feature"], "n": totals["n_sum"]})


def _build_frequencies(
    entries: pa.Table, order: int, languages: tuple[str, ...]
) -> _Frequencies:
    encoded = entries["feature"].combine_chunks().dictionary_encode()
    features = encoded.dictionary
    feature_ids = encoded.indices.to_numpy()
    if order != _WORD:
        features = pd.Index(
            window_hashes(RaggedArray.of_texts(features).values, order)[::order]
        )
    log_frequencies = entries["log_frequency"].to_numpy()
    gains = log_frequencies - log_frequencies.min(initial=0) + np.log(_ABSENCE_PENALTY)
    language_ids = pc.index_in(
        entries["language"], pa.array(languages, pa.string())
    ).to_numpy()
    return _Frequencies(
        features,
        [
            (feature_ids[language_ids == i], gains[language_ids == i])
            for i in range(len(languages))
        ],
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.folded(RaggedArray.of_texts(texts), _normalize_char)


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _pad_words(words: RaggedArray) -> RaggedArray:
    """Pad each word with a space on both sides so that n-grams capture word boundaries."""
    code_points = np.full(len(words.values) + 2 * len(words), ord(" "), np.int32)
    code_points[np.arange(len(words.values)) + 2 * words.owners + 1] = words.values
    return RaggedArray(code_points, words.lengths + 2)


def _ngram_starts(padded: RaggedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's start offset and word id. Space unigrams carry no language signal and are excluded."""
    word_ids = padded.owners
    starts = np.flatnonzero(
        padded.values != ord(" ")
        if order == 1
        else word_ids[: 1 - order] == word_ids[order - 1 :]
    )
    return starts, word_ids[starts]
