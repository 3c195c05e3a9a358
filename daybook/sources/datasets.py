"""Readers for the Parquet datasets in a data folder. Explicit schemas avoid a schema inference job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_INCIDENT_SCHEMA = "incident_date string, system_name string, incident_type string, incident_count bigint"
_DELAY_SCHEMA = (
    "delay_date string, corridor string, delay_type string, minutes_delayed bigint"
)
_SAMPLE_SCHEMA = "sample_id bigint, features array<float>"

SCHEMAS = {
    "sales_ledger": "row_id bigint, sale_date string, product string, quantity double, price double, total double",
    "incident_log": f"row_id bigint, {_INCIDENT_SCHEMA}",
    "incident_updates": f"row_id bigint, {_INCIDENT_SCHEMA}",
    "delay_log": f"row_id bigint, {_DELAY_SCHEMA}",
    "delay_feed": f"message_id bigint, received_at timestamp_ntz, {_DELAY_SCHEMA}",
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "corridor_days": (
        "reading_id bigint, service_date date, corridor string, avg_speed_kmh double, "
        "reported_incidents bigint, rainfall_mm double, event_intensity double, high_delay int"
    ),
    "risk_samples": f"{_SAMPLE_SCHEMA}, risk_label int, control_label int",
    "revenue_samples": f"{_SAMPLE_SCHEMA}, revenue double",
    "signal_samples": f"{_SAMPLE_SCHEMA}, outcome double, outcome_flag int",
    "start_weights": "network string, layer_no int, unit_no int, input_no int, weight double",
}

# Approximate micro-batch size. A backlog is processed in batches of whole files, oldest first.
BATCH_BYTES = 16 * 2**30


def file_source_options(**options) -> dict:
    """Merge ``options`` over file source defaults that limit the batch size and never skip a file."""
    # By default, a stream ignores a file moved in with a timestamp over a week older than the newest file's.
    defaults = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    if "maxFilesPerTrigger" not in options:
        defaults["maxBytesPerTrigger"] = BATCH_BYTES
    return {
        name: value for name, value in (defaults | options).items() if value is not None
    }


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """Stream the Parquet files that land under ``folder``, using the schema of dataset ``name``.

    ``options`` are passed to ``file_source_options``.
    """
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**file_source_options(**options))
        .parquet(folder)
    )
