"""Jobs that train a model, save its parameters to a table and score rows with the saved model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daybook.networks import (
    Fit,
    Network,
    TrainingSet,
    fit,
    fit_from_seed,
    with_prediction,
)
from daybook.networks.checkpoints import Checkpoints
from daybook.networks.training import StopRule
from daybook.plans.models.recipes import Recipe
from daybook.tables import SnapshotTable, Table

log = logging.getLogger(__name__)


def save_model(
    spark: SparkSession, recipe: Recipe, network: Network, model_table: str
) -> None:
    """Overwrite the table with the parameters of ``network``, in a single file as they are only a few hundred rows."""
    SnapshotTable(spark, model_table).replace(
        network.to_table(spark, recipe.network).coalesce(1)
    )


def load_model(spark: SparkSession, recipe: Recipe, model_table: str) -> Network | None:
    """Load the saved network, or return None if the model table does not exist."""
    table = Table(spark, model_table)
    return (
        Network.from_table(table.read(), recipe.network, recipe.problem.architecture)
        if table.exists()
        else None
    )


def run_training(
    train_df: DataFrame,
    recipe: Recipe,
    initial_network: Network,
    model_table: str,
    checkpoints: Checkpoints | None = None,
) -> Fit:
    """Train for the recipe's number of epochs and save the network after the final optimizer step."""
    with TrainingSet(train_df, recipe.problem) as training_set:
        result = fit(
            training_set,
            initial_network,
            recipe.optimizer,
            recipe.epochs,
            checkpoints=checkpoints,
            log_every=recipe.log_every,
        )
    save_model(train_df.sparkSession, recipe, result.network, model_table)
    return result


def run_training_until(
    train_df: DataFrame,
    recipe: Recipe,
    initial_network: Network,
    model_table: str,
    stop_rule: StopRule,
    most_epochs: int,
) -> Fit:
    """Train with early stopping and save the network that produced the last recorded loss."""
    with TrainingSet(train_df, recipe.problem) as training_set:
        result = fit(
            training_set,
            initial_network,
            recipe.optimizer,
            most_epochs,
            until=stop_rule,
            log_every=recipe.log_every,
        )
    save_model(train_df.sparkSession, recipe, result.measured, model_table)
    return result


def run_training_from_seed(
    train_df: DataFrame, recipe: Recipe, seed: int, model_table: str
) -> Fit:
    """Train a network from scratch until the loss stops improving, and save it unless there were no usable rows."""
    with TrainingSet(train_df, recipe.problem) as training_set:
        result = fit_from_seed(training_set, seed)
    if result.rows_used:
        save_model(train_df.sparkSession, recipe, result.network, model_table)
    return result


def train_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    recipe: Recipe,
    seed: int,
    model_table: str,
    output_column: str = "prediction",
) -> DataFrame:
    """Train and save a new model, then score ``scoring_df`` with it.

    With no usable training rows, predictions are null; there is no fallback to a previously saved model.
    """
    if not run_training_from_seed(train_df, recipe, seed, model_table).rows_used:
        return scoring_df.withColumn(output_column, lit(None).cast("double"))
    return score(scoring_df, recipe, model_table, output_column)


def score(
    df: DataFrame, recipe: Recipe, model_table: str, output_column: str = "prediction"
) -> DataFrame:
    """Add the saved model's prediction as ``output_column``; null if features are incomplete or no model exists."""
    network = load_model(df.sparkSession, recipe, model_table)
    if network is None:
        log.warning("%s holds no model yet, so nothing can be scored", model_table)
        return df.withColumn(output_column, lit(None).cast("double"))
    return with_prediction(df, network, recipe.problem.features, output_column)
