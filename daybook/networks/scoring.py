"""Network inference and evaluation. The network is built from column expressions, so scoring stays in the JVM."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    least,
    lit,
    ln,
    struct,
    when,
)

from daybook.functions.evaluation import optimization_barrier
from daybook.functions.vectors import elements, is_complete, sigmoid
from daybook.networks.backprop import MAX_CROSS_ENTROPY
from daybook.networks.model import Network
from daybook.networks.problem import CROSS_ENTROPY, Problem


def with_prediction(
    df: DataFrame, network: Network, features: Column, output_col: str = "prediction"
) -> DataFrame:
    """Add the network's prediction as ``output_col``, or null where ``features`` is incomplete.

    Also supports streaming DataFrames.
    """
    num_features = network.architecture.width
    input_cols = [f"_layer0_{i}" for i in range(num_features)]
    # Non-nullable inputs avoid a null check per weight in the generated code.
    columns = {
        name: coalesce(value, lit(0.0))
        for name, value in zip(input_cols, elements(features, num_features))
    }
    scored_df = df.withColumns(columns)
    temp_cols = list(input_cols)

    *hidden_layers, (output_unit,) = (layer.tolist() for layer in network.layers)
    for depth, units in enumerate(hidden_layers, start=1):
        columns = {
            f"_layer{depth}_{i}": _relu(_weighted_sum(unit, input_cols))
            for i, unit in enumerate(units)
        }
        scored_df, input_cols = scored_df.withColumns(columns), list(columns)
        temp_cols += input_cols

    scored_df = scored_df.withColumn(
        "_score", optimization_barrier(expr(_weighted_sum(output_unit, input_cols)))
    )
    output = (
        sigmoid(col("_score")) if network.architecture.sigmoid_output else col("_score")
    )
    return scored_df.withColumn(
        output_col, when(is_complete(features, num_features), output)
    ).drop(*temp_cols, "_score")


def squared_error(prediction: Column, target: Column) -> Column:
    return F.pow(prediction - target, 2)


def cross_entropy(probability: Column, label: Column) -> Column:
    """Return the binary cross-entropy for a 0/1 label, capped at ``MAX_CROSS_ENTROPY``. Nulls propagate."""
    likelihood = when(label == 1, probability).when(label == 0, 1.0 - probability)
    # Spark returns null for ln(0) and least() skips nulls, so a zero likelihood yields the cap.
    return when(likelihood.isNotNull(), least(-ln(likelihood), lit(MAX_CROSS_ENTROPY)))


def evaluate(df: DataFrame, networks: Mapping[Problem, Network]) -> DataFrame:
    """Return ``target_column``, ``rows_used``, ``rows_left_out`` and mean ``loss`` per problem, in one pass."""
    scored_df, summaries = df, []
    prediction_cols: dict[tuple, str] = {}
    for problem, network in networks.items():
        if (network, problem.inputs) not in prediction_cols:
            prediction_cols[network, problem.inputs] = output_col = (
                f"_prediction{len(prediction_cols)}"
            )
            scored_df = with_prediction(
                scored_df, network, problem.features, output_col
            )
        prediction = col(prediction_cols[network, problem.inputs])
        loss_fn = cross_entropy if problem.loss == CROSS_ENTROPY else squared_error
        is_valid = prediction.isNotNull() & problem.has_target
        summaries.append(
            struct(
                lit(problem.target).alias("target_column"),
                count_if(is_valid).alias("rows_used"),
                count_if(~is_valid).alias("rows_left_out"),
                avg(when(is_valid, loss_fn(prediction, col(problem.target)))).alias(
                    "loss"
                ),
            )
        )
    return scored_df.agg(array(*summaries).alias("problems")).select(inline("problems"))


def _weighted_sum(unit: Sequence[float], input_cols: Sequence[str]) -> str:
    """Build a unit's weighted sum as a SQL string, which takes one JVM call instead of several per weight."""
    bias, *weights = (
        f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
        for value in unit
    )
    return " + ".join(
        [bias, *(f"{weight} * {name}" for weight, name in zip(weights, input_cols))]
    )


def _relu(sql_expr: str) -> Column:
    """Apply ReLU. The expression is repeated so that Spark generates a separate method for it.

    Generating the whole network as one method quickly exceeds the JVM's 8 kB JIT compilation limit,
    which makes it run ten times slower.
    """
    return expr(f"greatest({sql_expr}, {sql_expr}, 0D)")
