"""Daybook: PySpark ETL, reporting and model training for dated operational records."""

__version__ = "0.2.0"
