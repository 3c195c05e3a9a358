"""Test language identification against a pure-Python reference implementation and on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import pytest
import regex

from daybook.llm.language import fit_language_model, with_language
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, prose, make_long_text


def tokenize_words(text):
    return [
        "".join(letter.lower()[0] for letter in word)
        for word in regex.findall(r"[\p{L}\p{M}]+", text or "")
    ]


def extract_ngrams(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def brute_force_identify(training, texts):
    languages = sorted({language for _, language in training})
    counts = defaultdict(Counter)
    for text, language in training:
        for order in range(5):
            counts[order, language].update(
                feature
                for word in tokenize_words(text)
                for feature in extract_ngrams(word, order)
            )
    log_probs = {
        key: {feature: math.log(n / counter.total()) for feature, n in counter.items()}
        for key, counter in counts.items()
    }
    unseen_log_probs = [
        min(min(log_probs[order, lang].values()) for lang in languages) - math.log(10)
        for order in range(5)
    ]

    def score_word(word, language):
        for order in 0, 4, 3, 2, 1:
            known_features = [
                feature
                for feature in extract_ngrams(word, order)
                if any(feature in log_probs[order, lang] for lang in languages)
            ]
            if known_features:
                return sum(
                    log_probs[order, language].get(feature, unseen_log_probs[order])
                    for feature in known_features
                ) / len(known_features)
        return 0

    for doc_id, text in enumerate(texts):
        if not regex.search(r"\p{L}", text or ""):
            yield doc_id, "und", 0.0
            continue
        words = tokenize_words(text)
        scores = [
            sum(score_word(word, language) for word in words) / math.sqrt(len(words))
            for language in languages
        ]
        yield doc_id, languages[scores.index(max(scores))], 1 / sum(
            math.exp(score - max(scores)) for score in scores
        )


def make_labelled_texts(seed, texts_per_language, n_words):
    rng = random.Random(seed)
    return [
        (prose(rng, n_words, language), language)
        for language in SYLLABLES
        for _ in range(texts_per_language)
    ]


@pytest.fixture
def fit(frame):
    schema = "text string, lang string"
    return lambda rows, **options: fit_language_model(
        frame(schema, *rows).repartition(3), **options
    )


def test_scores_match_reference_implementation(documents, fit):
    training = make_labelled_texts(0, 5, 30) * 2 + [(None, "north"), ("", "east")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for text, _ in make_labelled_texts(1, 5, 4)),
        "kvaño дамиla",
        "ø",
        "zq",
        "Kva KVA la",
    ]

    model = fit([*training, ("words without a language are not learned", None)])

    actual = collect_sorted_rows(
        with_language(documents(texts), model), "doc_id", "lang_pred", "score"
    )
    assert_same_rows(actual, list(brute_force_identify(training, texts)))


@pytest.mark.parametrize("size", [300, 400_000])
def test_model_classifies_held_out_texts_and_respects_size_limit(documents, fit, size):
    model = fit(make_labelled_texts(0, 20, 50), size=size)
    held_out = [*make_labelled_texts(1, 40, 5), (make_long_text(), "north")]

    actual = collect_sorted_rows(
        with_language(documents(text for text, _ in held_out), model),
        "doc_id",
        "lang_pred",
    )

    assert [language for _, language in actual] == [
        language for _, language in held_out
    ]
    assert (
        sum(
            len(indices)
            for table in model.frequencies.values()
            for indices, _ in table.gains
        )
        <= size
    )


def test_known_word_overrides_char_ngrams_and_long_text_is_not_truncated(
    documents, fit
):
    model = fit([("aaaa aaaaa aaaaaa " * 9, "one"), ("aaa bbb bbbb", "two")])
    texts = ["aaa", "aaaaaaa", "aaaa " * 2000 + "bbb " * 4000]
    actual = collect_sorted_rows(
        with_language(documents(texts), model), "doc_id", "lang_pred"
    )
    assert actual == [(0, "two"), (1, "one"), (2, "two")]


def test_familiarity_counts_known_words_and_backs_off_to_4_grams(documents, fit):
    # Of the 15 training 4-grams, the three from "wxyz" occur only once, so the expected coverage is 0.8.
    model = fit([("abcd abcd abcd abcd wxyz", "one")])
    texts = ["abcd wxyz", "abcde q q q", "q " * 10, "12", None]

    actual = collect_sorted_rows(
        with_language(documents(texts), model), "doc_id", "familiarity"
    )

    assert_same_rows(
        actual,
        [(0, 1.0), (1, (2 / 4 + 1) / (0.8 * 4 + 1)), (2, 1 / 9), (3, 0.0), (4, 0.0)],
    )


def test_tied_languages_split_confidence_equally(documents, fit):
    model = fit([("same words", "b"), ("same words", "a")])
    assert (
        collect_sorted_rows(
            with_language(documents(["same", "漢"]), model), "lang_pred", "score"
        )
        == [("a", 0.5)] * 2
    )


@pytest.mark.parametrize(
    "training", [[], [("words", None)], [(None, "en"), ("1 2", "en")]]
)
def test_language_is_undetermined_without_usable_training_data(
    documents, fit, training
):
    assert (
        collect_sorted_rows(
            with_language(documents(["words", None]), fit(training)),
            "lang_pred",
            "score",
        )
        == [("und", 0)] * 2
    )
