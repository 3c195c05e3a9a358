"""Test that results remain correct after executor loss removes shuffle outputs and cached blocks."""

import pytest

from daybook.networks import Network, TrainingSet
from daybook.plans.delays import queries as delays
from daybook.plans.incidents import queries as incidents
from daybook.plans.models.recipes import CLASSIFIER, RISK
from daybook.plans.sales import queries as sales
from daybook.sources.datasets import read_dataset
from tests.comparing import assert_matches_sql
from tests.test_queries_match_sql import SQL_BY_QUERY


def simulate_executor_loss(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        sales.product_ranking_by_year,
        incidents.incident_clean,
        delays.top_corridors_by_month,
    ],
    ids=lambda query: query.__name__,
)
def test_row_numbering_is_deterministic_after_executor_loss(
    spark, odd_dir, configure, query
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = query(spark, odd_dir)
    result_df.collect()

    simulate_executor_loss(spark)

    assert_matches_sql(result_df, SQL_BY_QUERY[query], odd_dir)


def test_cached_training_set_is_recomputed_after_executor_loss(spark, large_dir):
    network = Network.seeded(CLASSIFIER, 0)
    with TrainingSet(
        read_dataset(spark, large_dir, RISK.dataset), RISK.problem
    ) as training_set:
        loss, gradient = training_set.loss_and_gradient(network)
        simulate_executor_loss(spark)
        recomputed_loss, recomputed_gradient = training_set.loss_and_gradient(network)

    assert [recomputed_loss, *recomputed_gradient] == pytest.approx(
        [loss, *gradient], rel=1e-10
    )
