"""Synthetic features, labels and targets follow their specified distributions and depend only on seed and ID."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from daybook.plans.models import queries
from daybook.plans.models.recipes import REVENUE, RISK
from daybook.sources.datasets import read_dataset
from tests import brute_force
from tests.comparing import collect_sorted_rows


def load_feature_vectors(data_dir, recipe):
    """Return the complete feature vectors, sorted by sample ID."""
    records = sorted(
        brute_force.records(data_dir, recipe.dataset),
        key=lambda record: record["sample_id"],
    )
    return np.array(
        [
            inputs
            for record in records
            if (inputs := brute_force.extract_inputs(record, recipe))
        ]
    )


def assert_independent_noise(noise, expected_std, features):
    sqrt_n = np.sqrt(len(noise))
    assert abs(noise.mean()) <= 5 * expected_std / sqrt_n
    assert abs(noise.std() - expected_std) <= 4 * expected_std / sqrt_n
    assert np.abs(np.corrcoef(noise, features.T)[0, 1:]).max() <= 5 / sqrt_n


@pytest.fixture(params=["small", "odd", "large"])
def sample_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_features_are_independent_and_standard_normal(spark, sample_dir):
    rows = collect_sorted_rows(queries.random_features(spark, sample_dir))
    samples = np.array([[*features, target] for _, features, target in rows])
    sqrt_n = np.sqrt(len(samples))

    assert samples.shape == (
        read_dataset(spark, sample_dir, "incident_log").count(),
        11,
    )
    assert np.abs(samples.mean(axis=0)).max() <= 5 / sqrt_n
    assert np.abs(samples.var(axis=0) - 1).max() <= 8 / sqrt_n
    assert np.abs((np.abs(samples) < 1).mean(axis=0) - 0.6827).max() <= 3 / sqrt_n
    adjacent_rows = np.hstack([samples[:-1], samples[1:]])
    assert np.abs(np.corrcoef(adjacent_rows.T) - np.eye(22)).max() <= 5 / sqrt_n


def test_random_labels_are_balanced_in_each_subgroup(spark, sample_dir):
    labelled_df = queries.random_labels(spark, sample_dir).join(
        read_dataset(spark, sample_dir, RISK.dataset), "sample_id"
    )
    assert collect_sorted_rows(labelled_df.select("coin_label").distinct()) == [
        (0.0,),
        (1.0,),
    ]
    for predicate in (
        "true",
        "risk_label = 1",
        "control_label = 1",
        "get(features, 0) > 0",
        "sample_id % 2 = 0",
    ):
        count, positive_rate = (
            labelled_df.filter(predicate).agg(F.count("*"), avg("coin_label")).first()
        )
        assert abs(positive_rate - 0.5) <= 2.5 / np.sqrt(count)


def test_linear_target_matches_reported_coefficients_plus_noise(spark, sample_dir):
    _, weights, biases, targets = zip(
        *collect_sorted_rows(queries.linear_target(spark, sample_dir))
    )
    features = load_feature_vectors(sample_dir, REVENUE)

    assert len({(*row, bias) for row, bias in zip(weights, biases)}) == 1
    assert_independent_noise(targets - features @ weights[0] - biases[0], 0.5, features)


def test_logistic_label_matches_risk_model_plus_noise(spark, sample_dir):
    _, noise, probabilities, labels = map(
        np.array, zip(*collect_sorted_rows(queries.logistic_label(spark, sample_dir)))
    )
    features = load_feature_vectors(sample_dir, RISK)

    assert_independent_noise(noise, 0.3, features)
    np.testing.assert_allclose(
        probabilities,
        1 / (1 + np.exp(1 - features @ [0.8, 0.6, 0.7, 0.5] - noise)),
        atol=1e-12,
    )
    assert (labels == (probabilities > 0.5)).all()


@pytest.mark.parametrize(
    "query",
    [
        queries.random_features,
        queries.random_labels,
        queries.linear_target,
        queries.logistic_label,
    ],
    ids=lambda query: query.__name__,
)
def test_values_depend_on_seed_not_partitioning(spark, odd_dir, configure, query):
    baseline_rows = collect_sorted_rows(query(spark, odd_dir))
    configure("spark.sql.files.minPartitionNum", 1)

    assert query(spark, odd_dir).rdd.getNumPartitions() == 1
    assert collect_sorted_rows(query(spark, odd_dir)) == baseline_rows
    assert collect_sorted_rows(query(spark, odd_dir, seed=1)) != baseline_rows
