"""Synthetic samples for trying a recipe before real data is available or validating it against ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daybook.operators import synthetic
from daybook.plans.models import recipes
from daybook.plans.models.recipes import (
    LABEL_NOISE,
    RISK_BIAS,
    RISK_WEIGHTS,
    TARGET_NOISE,
    Recipe,
)


def with_synthetic_target(
    samples_df: DataFrame, id_column: str, recipe: Recipe, seed: int
) -> DataFrame:
    """Return the ID column, ``features`` and a synthetic target for the recipe.

    Risk labels come from the linear risk model and revenue targets from a random linear model, both with
    added noise. The control and signal targets are purely random.
    """
    if recipe is recipes.RISK:
        labelled_df = synthetic.with_logistic_label(
            samples_df, id_column, RISK_WEIGHTS, RISK_BIAS, LABEL_NOISE, seed
        )
        target_column = "derived_label"
    elif recipe is recipes.REVENUE:
        labelled_df = synthetic.with_linear_target(
            samples_df, id_column, recipe.problem.architecture.width, TARGET_NOISE, seed
        )
        target_column = "noisy_target"
    elif recipe is recipes.SIGNAL:
        labelled_df = synthetic.with_random_target(samples_df, id_column, seed)
        target_column = "random_target"
    elif recipe in (recipes.CONTROL, recipes.SIGNAL_FLAG):
        labelled_df = synthetic.with_random_label(samples_df, id_column, seed)
        target_column = "coin_label"
    else:
        raise ValueError(f"there is no rule for generating {recipe.problem.target}")
    return labelled_df.select(
        id_column, "features", col(target_column).alias(recipe.problem.target)
    )


def generate_samples(
    keys_df: DataFrame, id_column: str, recipe: Recipe, seed: int
) -> DataFrame:
    """Generate one sample per row of ``keys_df``, with standard-normal features and the recipe's synthetic target."""
    features_df = synthetic.with_random_features(
        keys_df.select(id_column), id_column, recipe.problem.architecture.width, seed
    )
    return with_synthetic_target(features_df, id_column, recipe, seed)
