"""Date parsing and format inference for string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daybook.functions.dates import MIXED, detect_date_format, parse_date, strip_time
from daybook.functions.evaluation import optimization_barrier

INFER = "infer"
INFER_WITH_TIME = "infer-with-time"


def with_parsed_date(
    df: DataFrame,
    input_col: str,
    output_col: str,
    date_format: str,
    position: str = "row_id",
) -> DataFrame:
    """Parse ``input_col`` into the date column ``output_col``. Invalid dates become null.

    ``date_format`` is any format accepted by ``parse_date``, or ``INFER`` to use ``infer_date_format``.
    ``INFER_WITH_TIME`` also infers the format, after stripping any trailing time of day.
    """
    if date_format == INFER_WITH_TIME:
        return with_parsed_date(
            df.withColumn(output_col, strip_time(col(input_col))),
            output_col,
            output_col,
            INFER,
            position,
        )
    if date_format == INFER:
        date_format = infer_date_format(df, input_col, position)
    return df.withColumn(
        output_col, optimization_barrier(parse_date(col(input_col), date_format))
    )


def infer_date_format(df: DataFrame, input_col: str, position: str = "row_id") -> str:
    """Infer the date format from the first non-empty value, or return ``MIXED`` if no known format matches.

    An ambiguous first value such as 12/01/2023 is treated as month-first, which misparses day-first
    data. Specify the format explicitly whenever it is known.
    """
    first_date_df = (
        df.filter(col(input_col) != "").orderBy(position).select(input_col).limit(1)
    )
    format_rows = first_date_df.select(detect_date_format(col(input_col))).collect()
    return format_rows[0][0] if format_rows else MIXED
