"""Test the quality classifier on held-out texts and check that it minimises the non-negative PU risk."""

import random

import numpy as np
import pytest

from daybook.llm.quality import fit_quality_model, with_quality
from daybook.llm.text_features import FEATURES, with_text_features
from daybook.scratch import stage
from tests.comparing import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, junk, prose, make_long_text


@pytest.fixture
def measured(documents):
    rng = random.Random(3)

    def make_features_df(n_good, n_bad=0):
        texts = [
            make_text(rng, rng.randint(30, 120))
            for make_text in [prose] * n_good + [junk] * n_bad
        ]
        return stage(with_text_features(documents(texts)))

    return make_features_df


@pytest.mark.parametrize("bad_share", [0.1, 0.5])
def test_detects_low_quality_texts_without_negative_labels(measured, bad_share):
    model = fit_quality_model(
        measured(500), measured(round(1500 * (1 - bad_share)), round(1500 * bad_share))
    )

    predictions = [
        predicted
        for _, predicted in collect_sorted_rows(
            with_quality(measured(200, 200), model), "doc_id", "predicted"
        )
    ]

    assert model.converged
    assert model.prior == pytest.approx(1 - bad_share, abs=0.06)
    assert predictions == [1] * 200 + [0] * 200


def test_clean_corpus_has_no_rejections(measured):
    model = fit_quality_model(measured(200), measured(600))
    assert with_quality(measured(200), model).filter("predicted = 0").isEmpty()


@pytest.mark.parametrize(
    "prior", [0.6, 0.95], ids=["estimate stands", "estimate is clamped"]
)
def test_weights_minimise_non_negative_risk(measured, prior):
    training_dfs = measured(100), measured(210, 90)
    positives, unlabelled = (
        np.array(
            [[*features, 1] for (features,) in collect_sorted_rows(df, "features")]
        )
        for df in training_dfs
    )

    def compute_risk(weights):
        negative_risk = (
            np.logaddexp(0, unlabelled @ weights).mean()
            - prior * np.logaddexp(0, positives @ weights).mean()
        )
        return (
            prior * np.logaddexp(0, -positives @ weights).mean()
            + max(0, negative_risk)
            + weights @ weights / 2000
        )

    weights = np.array(fit_quality_model(*training_dfs, prior=prior, ridge=0.1).weights)

    perturbations = np.random.default_rng(0).normal(0, 0.05, (500, len(weights)))
    assert (
        compute_risk(weights)
        < min(compute_risk(weights + delta) for delta in perturbations) + 1e-4
    )


def test_reports_non_convergence_at_iteration_limit(measured, caplog):
    assert not fit_quality_model(
        measured(50), measured(50, 50), most_passes=1
    ).converged
    assert "still improving" in caplog.text


def test_blank_texts_score_zero_and_others_between_zero_and_one(documents, measured):
    model = fit_quality_model(measured(100), measured(200, 100))
    texts = [*EDGE_CASE_TEXTS, make_long_text()]
    scores = collect_sorted_rows(
        with_quality(with_text_features(documents(texts)), model),
        "doc_id",
        "score",
        "predicted",
    )

    for text, (_, score, predicted) in zip(texts, scores, strict=True):
        assert 0 < score < 1 if (text or "").strip(" \t\n\r\x0b\x0c") else score == 0
        assert predicted == (score >= 0.7)
    assert scores[-1][2] == 1


@pytest.mark.parametrize("trusted", [0, 1, 3])
def test_keeps_good_texts_when_positive_labels_are_insufficient(measured, trusted):
    model = fit_quality_model(measured(trusted), measured(30))
    assert with_quality(measured(30), model).filter("predicted = 0").isEmpty()


def test_features_are_word_ratios_independent_of_adjacent_rows(frame):
    docs = frame(
        "doc_id int, text string",
        (0, "Hi"),
        (1, "Hi Hi Hi Hi BUY!! 4, $ ok."),
        (2, "ok."),
    ).coalesce(1)
    ratios = dict(
        zip(
            FEATURES,
            collect_sorted_rows(with_text_features(docs), "doc_id", "features")[1][1],
        )
    )

    counts = {name: round(ratio * 16) for name, ratio in ratios.items() if ratio}
    assert counts == {
        **dict.fromkeys(
            ["all_capitals", "digit", "symbol", "exclamation", "full_stop", "comma"], 1
        ),
        "piled_punctuation": 1,
        **{
            "no_letter": 2,
            "capitalised": 4,
            "same_as_previous": 3,
            "same_as_second_previous": 2,
        },
        "starts_repeated_trigram": 1,
    }
