"""Test that each query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import pytest

from daybook.plans.delays import queries as delays
from daybook.plans.deliveries import queries as deliveries
from daybook.plans.incidents import queries as incidents
from daybook.plans.models import queries as models
from daybook.plans.sales import queries as sales
from tests.comparing import assert_matches_sql, collect_sorted_rows

SQL_BY_QUERY = {
    deliveries.csv_scan_incidents: deliveries.SCANNED_INCIDENTS_SQL,
    deliveries.csv_scan_sales_dates: deliveries.SCANNED_SALES_SQL,
    deliveries.csv_infer_schema: deliveries.INFERRED_SCHEMAS_SQL,
    deliveries.csv_validate_files: deliveries.VALIDATED_FILES_SQL,
    deliveries.csv_load_untyped: deliveries.UNTYPED_COLUMNS_SQL,
    deliveries.csv_export_round_trip: deliveries.EXPORTED_LEDGER_SQL,
    deliveries.table_profile: deliveries.TABLE_PROFILE_SQL,
    deliveries.parse_dates_inferred: deliveries.INFERRED_DAYS_SQL,
    incidents.first_rows: incidents.FIRST_ROWS_SQL,
    incidents.incident_clean: incidents.INCIDENT_CLEAN_SQL,
    incidents.incident_types_seen: incidents.INCIDENT_TYPES_SEEN_SQL,
    incidents.date_reading_audit: incidents.DATE_READING_AUDIT_SQL,
    incidents.top_systems_of_year: incidents.TOP_SYSTEMS_OF_YEAR_SQL,
    incidents.top_systems_by_type: incidents.TOP_SYSTEMS_BY_TYPE_SQL,
    incidents.system_monthly_calendar: incidents.SYSTEM_MONTHLY_CALENDAR_SQL,
    incidents.incident_unseen_keys: incidents.INCIDENT_UNSEEN_KEYS_SQL,
    incidents.incident_load_conflicts: incidents.INCIDENT_LOAD_CONFLICTS_SQL,
    incidents.incident_load_reconciliation: incidents.INCIDENT_LOAD_RECONCILIATION_SQL,
    incidents.stored_table_query: incidents.STORED_TYPE_TOTALS_SQL,
    incidents.incident_totals_refresh: incidents.INCIDENT_TOTALS_REFRESH_SQL,
    sales.sales_clean_imputed: sales.SALES_CLEAN_IMPUTED_SQL,
    sales.sales_clean_strict: sales.SALES_CLEAN_STRICT_SQL,
    sales.sales_total_mismatches: sales.SALES_TOTAL_MISMATCHES_SQL,
    sales.sales_repair_impact: sales.SALES_REPAIR_IMPACT_SQL,
    sales.product_monthly_resample: sales.PRODUCT_MONTHLY_RESAMPLE_SQL,
    sales.product_ranking_by_year: sales.PRODUCT_RANKING_BY_YEAR_SQL,
    sales.sales_days_by_prefix: sales.SALES_DAYS_BY_PREFIX_SQL,
    sales.sales_variant_comparison: sales.SALES_VARIANT_COMPARISON_SQL,
    sales.sales_keyed_load: sales.KEYED_SALES_SQL,
    sales.sales_append_load: sales.SALES_APPEND_LOAD_SQL,
    sales.sales_replace_unique: sales.UNIQUE_SALES_SQL,
    sales.sales_date_backfill: sales.BACKFILLED_SALES_SQL,
    delays.delay_clean: delays.CLEANED_LOG_SQL,
    delays.delay_missing_audit: delays.DELAY_MISSING_AUDIT_SQL,
    delays.corridor_monthly_totals: delays.CORRIDOR_MONTHLY_TOTALS_SQL,
    delays.top_corridors_by_month: delays.TOP_CORRIDORS_BY_MONTH_SQL,
    delays.delay_load_counts: delays.DELAY_LOAD_COUNTS_SQL,
    delays.delay_load_restart: delays.STORED_AFTER_FEED_SQL,
    delays.delay_corrections_upsert: delays.CORRECTED_DELAYS_SQL,
    models.linear_risk_score: models.LINEAR_RISK_SCORE_SQL,
    models.network_predict: models.NETWORK_PREDICTIONS_SQL,
    models.network_mse_loss: models.SQUARED_ERRORS_SQL,
    models.network_bce_loss: models.CROSS_ENTROPIES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_keyed_load_assigns_increasing_ids_across_batches(spark, data_dir):
    stored_df = incidents.incident_keyed_load(spark, data_dir)

    assert_matches_sql(
        stored_df.drop("incident_id"), incidents.STORED_AFTER_UPDATES_SQL, data_dir
    )
    ids = [
        row[-1]
        for row in collect_sorted_rows(stored_df, "delivery", "row_id", "incident_id")
    ]
    assert all(
        previous_id < current_id for previous_id, current_id in zip([0, *ids], ids)
    )
