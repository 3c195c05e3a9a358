"""Queries on the sample datasets, ``corridor_days`` and the initial networks in ``start_weights``.

Training queries save the model parameters to ``model_table``, which defaults to a scratch table whose name is logged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from daybook.functions.dates import in_range, in_year
from daybook.functions.vectors import binarize
from daybook.networks import (
    Network,
    TrainingSet,
    evaluate,
    fit,
    levelled_off,
    with_prediction,
)
from daybook.networks.checkpoints import Checkpoints
from daybook.networks.samples import mean_gradient
from daybook.operators import synthetic
from daybook.plans.delays.records import clean_delays
from daybook.plans.models import jobs, reports
from daybook.plans.models.generated import generate_samples, with_synthetic_target
from daybook.plans.models.recipes import (
    CONTROL,
    HIGH_DELAY,
    LABEL_NOISE,
    REGRESSOR,
    REVENUE,
    RISK,
    RISK_BIAS,
    RISK_WEIGHTS,
    SIGNAL,
    SIGNAL_FLAG,
    SIGNAL_NETWORK,
    TARGET_NOISE,
    Recipe,
)
from daybook.plans.reporting import union_by_name
from daybook.scratch import scratch_database, scratch_folder
from daybook.sources.datasets import read_dataset
from daybook.tables import SnapshotTable

REPORT_YEAR = 2025

# SAMPLE_SEED seeds independent random draws; MODEL_SEED seeds everything derived from features.
SAMPLE_SEED = 0
MODEL_SEED = 1337


def load_initial_network(spark: SparkSession, data_dir: str, recipe: Recipe) -> Network:
    """Load the recipe's untrained network from ``start_weights``."""
    weights_df = read_dataset(spark, data_dir, "start_weights")
    return Network.from_table(weights_df, recipe.network, recipe.problem.architecture)


def random_features(
    spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Generate ten standard-normal features and a target for each incident log row, deterministic per ID."""
    keys_df = read_dataset(spark, data_dir, "incident_log").select("row_id")
    features_df = synthetic.with_random_features(
        keys_df, "row_id", SIGNAL_NETWORK.width, seed
    )
    return synthetic.with_random_target(features_df, "row_id", seed)


def random_labels(
    spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Generate a uniform random 0/1 label for each risk sample, deterministic per ID and independent of features."""
    keys_df = read_dataset(spark, data_dir, RISK.dataset).select("sample_id")
    return synthetic.with_random_label(keys_df, "sample_id", seed)


def linear_target(
    spark: SparkSession, data_dir: str, seed: int = MODEL_SEED
) -> DataFrame:
    """Generate a synthetic regression target: a random linear function of the revenue features, plus noise."""
    samples_df = read_dataset(spark, data_dir, REVENUE.dataset)
    labelled_df = synthetic.with_linear_target(
        samples_df, "sample_id", REGRESSOR.width, TARGET_NOISE, seed
    )
    return labelled_df.select("sample_id", "weights", "bias", "noisy_target")


def logistic_label(
    spark: SparkSession, data_dir: str, seed: int = MODEL_SEED
) -> DataFrame:
    """Generate a synthetic 0/1 label by thresholding the noisy linear risk model's probability at 0.5."""
    samples_df = read_dataset(spark, data_dir, RISK.dataset)
    labelled_df = synthetic.with_logistic_label(
        samples_df, "sample_id", RISK_WEIGHTS, RISK_BIAS, LABEL_NOISE, seed
    )
    return labelled_df.select("sample_id", "noise", "probability", "derived_label")


def _is_complete_sql(features: str, width: int) -> str:
    return f"len({features}) = {width} AND len([x FOR x IN {features} IF isfinite(x)]) = {width}"


def linear_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's score, ReLU activation, probability and predicted class for each risk sample."""
    scored_df = reports.with_linear_scores(
        read_dataset(spark, data_dir, RISK.dataset), RISK_WEIGHTS, RISK_BIAS
    )
    return scored_df.select(
        "sample_id", "score", "rectified", "probability", "predicted"
    )


LINEAR_RISK_SCORE_SQL = f"""
SELECT sample_id,
       CASE WHEN {_is_complete_sql("f", 4)} THEN f[1] * 0.8 + f[2] * 0.6 + f[3] * 0.7 + f[4] * 0.5 - 1 END AS score,
       if(score < 0, 0, score) AS rectified, 1 / (1 + exp(-score)) AS probability,
       (probability > 0.5)::DOUBLE AS predicted
FROM (SELECT sample_id, features::DOUBLE[] AS f FROM risk_samples)"""


def predictions_sql(recipe: Recipe) -> str:
    """Build SQL that adds the initial network's ``prediction`` to the recipe's dataset, using list expressions."""
    architecture = recipe.problem.architecture
    inputs = recipe.problem.inputs
    features = inputs if isinstance(inputs, str) else f"[{', '.join(inputs)}]"
    query = f"SELECT *, {features}::DOUBLE[] AS layer0 FROM {recipe.dataset}"
    for layer_no, input_size in enumerate(architecture.sizes[:-1], start=1):
        weights_query = f"""
        SELECT list(unit ORDER BY unit_no) FROM (
            SELECT unit_no, list(weight ORDER BY input_no) AS unit FROM start_weights
            WHERE network = '{recipe.network}' AND layer_no = {layer_no} GROUP BY unit_no)"""
        pre_activation = " + ".join(
            [
                "unit[1]",
                *(
                    f"unit[{n + 1}] * layer{layer_no - 1}[{n}]"
                    for n in range(1, input_size + 1)
                ),
            ]
        )
        activation = (
            pre_activation
            if layer_no == len(architecture.shapes)
            else f"greatest({pre_activation}, 0)"
        )
        query = f"""
        SELECT * EXCLUDE (units), [{activation} FOR unit IN units] AS layer{layer_no}
        FROM (SELECT *, ({weights_query}) AS units FROM ({query}))"""
    score = f"layer{len(architecture.shapes)}[1]"
    output = f"1 / (1 + exp(-{score}))" if architecture.sigmoid_output else score
    return f"SELECT *, if({_is_complete_sql('layer0', architecture.width)}, {output}, NULL) AS prediction FROM ({query})"


def network_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions of the initial risk, signal and revenue networks for every sample in their datasets."""
    return union_by_name(
        with_prediction(
            read_dataset(spark, data_dir, recipe.dataset),
            load_initial_network(spark, data_dir, recipe),
            recipe.problem.features,
        ).select(lit(recipe.network).alias("network"), "sample_id", "prediction")
        for recipe in (RISK, SIGNAL, REVENUE)
    )


NETWORK_PREDICTIONS_SQL = " UNION ALL ".join(
    f"SELECT '{recipe.network}' AS network, sample_id, prediction FROM ({predictions_sql(recipe)})"
    for recipe in (RISK, SIGNAL, REVENUE)
)


def _mean_losses(spark: SparkSession, data_dir: str, *recipes: Recipe) -> DataFrame:
    """Compute the mean loss of each recipe's initial network. All recipes must share a dataset."""
    recipes_by_network = {recipe.network: recipe for recipe in recipes}
    networks = {
        name: load_initial_network(spark, data_dir, recipe)
        for name, recipe in recipes_by_network.items()
    }
    samples_df = read_dataset(spark, data_dir, recipes[0].dataset)
    losses_df = evaluate(
        samples_df, {recipe.problem: networks[recipe.network] for recipe in recipes}
    )
    name_exprs = (
        when(col("target_column") == recipe.problem.target, recipe.network)
        for recipe in recipes
    )
    return losses_df.select(
        "target_column",
        coalesce(*name_exprs).alias("network"),
        "rows_used",
        "rows_left_out",
        "loss",
    )


def _loss_sql(recipe: Recipe, loss_expr: str) -> str:
    target = recipe.problem.target
    is_valid_target = (
        "target IN (0, 1)" if recipe.problem.binary else "isfinite(target)"
    )
    return f"""
    SELECT '{target}' AS target_column, '{recipe.network}' AS network, count(cost) AS rows_used,
           count(*) - count(cost) AS rows_left_out, avg(cost) AS loss
    FROM (SELECT {target} AS target, CASE WHEN prediction IS NOT NULL AND {is_valid_target} THEN {loss_expr} END AS cost
          FROM ({predictions_sql(recipe)}))"""


def network_mse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error of the initial signal and revenue networks against each of their targets."""
    return union_by_name(
        [
            _mean_losses(spark, data_dir, SIGNAL, SIGNAL_FLAG),
            _mean_losses(spark, data_dir, REVENUE),
        ]
    )


SQUARED_ERRORS_SQL = " UNION ALL ".join(
    _loss_sql(recipe, "pow(prediction - target, 2)")
    for recipe in (SIGNAL, SIGNAL_FLAG, REVENUE)
)


def network_bce_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean binary cross-entropy of the saved risk, control and delay classifiers."""
    return union_by_name(
        [
            _mean_losses(spark, data_dir, RISK, CONTROL),
            _mean_losses(spark, data_dir, HIGH_DELAY),
        ]
    ).drop("target_column")


_CROSS_ENTROPY_SQL = (
    "-ln(greatest(if(target = 1, prediction, 1 - prediction), exp(-100)))"
)
CROSS_ENTROPIES_SQL = " UNION ALL ".join(
    f"SELECT * EXCLUDE (target_column) FROM ({_loss_sql(recipe, _CROSS_ENTROPY_SQL)})"
    for recipe in (RISK, CONTROL, HIGH_DELAY)
)


def network_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-parameter gradient of the initial revenue network's mean loss; null if no rows are usable."""
    network = load_initial_network(spark, data_dir, REVENUE)
    gradient = mean_gradient(
        read_dataset(spark, data_dir, REVENUE.dataset), REVENUE.problem, network
    )
    return REGRESSOR.tabulate(spark, "gradient", gradient)


def _resolve_model_table(spark: SparkSession, model_table: str | None = None) -> str:
    return model_table or f"{scratch_database(spark)}.model"


def _loss_curve(
    spark: SparkSession, data_dir: str, recipe: Recipe, model_table: str | None
) -> DataFrame:
    train_df = read_dataset(spark, data_dir, recipe.dataset)
    initial_network = load_initial_network(spark, data_dir, recipe)
    return jobs.run_training(
        train_df, recipe, initial_network, _resolve_model_table(spark, model_table)
    ).loss_curve(spark)


def train_risk_classifier(
    spark: SparkSession, data_dir: str, model_table: str | None = None
) -> DataFrame:
    """Train the risk classifier and return its loss curve."""
    return _loss_curve(spark, data_dir, RISK, model_table)


def train_delay_classifier(
    spark: SparkSession, data_dir: str, model_table: str | None = None
) -> DataFrame:
    """Train the high-delay classifier on unscaled features and return its loss curve."""
    return _loss_curve(spark, data_dir, HIGH_DELAY, model_table)


def train_control_classifier(
    spark: SparkSession, data_dir: str, model_table: str | None = None
) -> DataFrame:
    """Train a baseline classifier on labels unrelated to the features and return its loss curve."""
    return _loss_curve(spark, data_dir, CONTROL, model_table)


def train_sigmoid_mse(
    spark: SparkSession, data_dir: str, model_table: str | None = None
) -> DataFrame:
    """Train the signal network on its continuous target and return its loss curve."""
    return _loss_curve(spark, data_dir, SIGNAL, model_table)


def train_sigmoid_mse_binary(
    spark: SparkSession, data_dir: str, model_table: str | None = None
) -> DataFrame:
    """Train the signal network on its binary target and return its loss curve, flagging the logged epochs."""
    loss_curve_df = _loss_curve(spark, data_dir, SIGNAL_FLAG, model_table)
    return loss_curve_df.withColumn("logged", col("epoch") % SIGNAL_FLAG.log_every == 0)


def train_revenue_regressor(
    spark: SparkSession, data_dir: str, model_table: str | None = None
) -> DataFrame:
    """Train the revenue regressor with Adam and return its loss curve."""
    return _loss_curve(spark, data_dir, REVENUE, model_table)


def _synthetic_target_loss_curve(
    spark: SparkSession, data_dir: str, recipe: Recipe
) -> DataFrame:
    train_df = with_synthetic_target(
        read_dataset(spark, data_dir, recipe.dataset), "sample_id", recipe, MODEL_SEED
    )
    initial_network = Network.seeded(recipe.problem.architecture, MODEL_SEED)
    return jobs.run_training(
        train_df, recipe, initial_network, _resolve_model_table(spark)
    ).loss_curve(spark)


def train_on_logistic_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a risk classifier from scratch on labels generated by the linear risk model and return its loss curve."""
    return _synthetic_target_loss_curve(spark, data_dir, RISK)


def train_on_linear_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a revenue regressor from scratch on a synthetic linear target and return its loss curve."""
    return _synthetic_target_loss_curve(spark, data_dir, REVENUE)


def generate_and_train(
    spark: SparkSession,
    data_dir: str,
    seed: int = SAMPLE_SEED,
    model_table: str | None = None,
) -> DataFrame:
    """Generate a random sample per sales ledger row, fit the signal network to the samples and score them."""
    samples_df = generate_samples(
        read_dataset(spark, data_dir, "sales_ledger"), "row_id", SIGNAL, seed
    )
    initial_network = load_initial_network(spark, data_dir, SIGNAL)
    trained_network = jobs.run_training(
        samples_df, SIGNAL, initial_network, _resolve_model_table(spark, model_table)
    ).network
    scored_df = with_prediction(samples_df, trained_network, SIGNAL.problem.features)
    return scored_df.select(
        "row_id",
        "features",
        col(SIGNAL.problem.target).alias("random_target"),
        "prediction",
    )


def train_until_converged(
    spark: SparkSession, data_dir: str, model_table: str | None = None
) -> DataFrame:
    """Train the revenue regressor with early stopping and return its loss curve.

    Training stops at the first epoch after the tenth in which the loss changes by at most 0.5%.
    """
    train_df = read_dataset(spark, data_dir, REVENUE.dataset)
    initial_network = load_initial_network(spark, data_dir, REVENUE)
    stop_rule = levelled_off(tolerance=0.005, after=10)
    model_table = _resolve_model_table(spark, model_table)
    result = jobs.run_training_until(
        train_df, REVENUE, initial_network, model_table, stop_rule, most_epochs=100
    )
    is_last_epoch = col("epoch") == len(result.losses)
    return result.loss_curve(spark).select(
        "epoch", "loss", (is_last_epoch & result.converged).alias("converged")
    )


def train_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    model_table: str | None = None,
    stop_after: int = 17,
) -> DataFrame:
    """Interrupt training of the revenue regressor, resume it from a checkpoint and return the saved parameters."""
    train_df = read_dataset(spark, data_dir, REVENUE.dataset)
    initial_network = load_initial_network(spark, data_dir, REVENUE)
    checkpoints = Checkpoints(f"{scratch_folder(spark)}/training", every=15)

    def should_stop(losses: Sequence[float]) -> bool:
        return len(losses) >= stop_after

    with TrainingSet(train_df, REVENUE.problem) as training_set:
        fit(
            training_set,
            initial_network,
            REVENUE.optimizer,
            REVENUE.epochs,
            until=should_stop,
            checkpoints=checkpoints,
        )

    model_table = _resolve_model_table(spark, model_table)
    jobs.run_training(train_df, REVENUE, initial_network, model_table, checkpoints)
    return SnapshotTable(spark, model_table).read().drop("network")


def corridor_risk_vs_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the delay classifier and compare each corridor's mean risk with its delay minutes in the report year."""
    readings_df = read_dataset(spark, data_dir, HIGH_DELAY.dataset)
    initial_network = load_initial_network(spark, data_dir, HIGH_DELAY)
    with TrainingSet(readings_df, HIGH_DELAY.problem) as training_set:
        result = fit(
            training_set, initial_network, HIGH_DELAY.optimizer, HIGH_DELAY.epochs
        )
    delays_df = clean_delays(read_dataset(spark, data_dir, "delay_log"))
    return reports.compare_risk_with_delays(
        readings_df, delays_df, result.network, REPORT_YEAR
    )


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    recipe: Recipe,
    model_table: str | None,
    name: str,
) -> DataFrame:
    samples_df = read_dataset(spark, data_dir, recipe.dataset)
    model_table = _resolve_model_table(spark, model_table)
    scored_df = jobs.train_and_score(
        samples_df, samples_df, recipe, MODEL_SEED, model_table, name
    )
    return scored_df.withColumn("trained_on", recipe.problem.is_usable)


def risk_train_and_score(
    spark: SparkSession, data_dir: str, model_table: str | None = None
) -> DataFrame:
    """Train the risk classifier to convergence and return a probability and predicted class for every sample."""
    scored_df = _train_and_score(spark, data_dir, RISK, model_table, "probability")
    return scored_df.select(
        "sample_id",
        "probability",
        binarize(col("probability")).cast("int").alias("predicted"),
    )


def revenue_train_and_predict(
    spark: SparkSession, data_dir: str, model_table: str | None = None
) -> DataFrame:
    """Train the regressor to convergence and predict revenue for every sample, including unlabelled ones."""
    scored_df = _train_and_score(spark, data_dir, REVENUE, model_table, "prediction")
    return scored_df.select("sample_id", "trained_on", "prediction")


def high_delay_forecast(
    spark: SparkSession, data_dir: str, model_table: str | None = None
) -> DataFrame:
    """Predict the probability of a high-delay day for every distinct reading, including recent unlabelled ones."""
    scored_df = _train_and_score(
        spark, data_dir, HIGH_DELAY, model_table, "probability"
    )
    return scored_df.select("reading_id", "trained_on", "probability").dropDuplicates(
        ["reading_id"]
    )


def high_delay_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly forecast metrics for the report year, using a classifier trained only on earlier readings."""
    readings_df = read_dataset(spark, data_dir, HIGH_DELAY.dataset)
    service_date = col("service_date")
    train_df = readings_df.filter(
        in_range(service_date, date.min, date(REPORT_YEAR, 1, 1))
    )
    test_df = readings_df.filter(in_year(service_date, REPORT_YEAR))
    scored_df = jobs.train_and_score(
        train_df,
        test_df,
        HIGH_DELAY,
        MODEL_SEED,
        _resolve_model_table(spark),
        "probability",
    )
    return reports.monthly_forecast_quality(scored_df)
