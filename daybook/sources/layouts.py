"""CSV column layouts for each record type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A CSV column: its ``header`` in the file, and its ``name`` and Spark ``type`` once read.

    The type is ``string``, ``bigint``, ``double``, or ``date`` together with a ``date_format``.
    """

    header: str
    name: str
    type: str = "string"
    date_format: str | None = None


Layout = Sequence[Field]

SALES = (
    Field("Date", "sale_date"),
    Field("Product", "product"),
    Field("Quantity", "quantity", "double"),
    Field("Price", "price", "double"),
    Field("Total", "total", "double"),
)
INCIDENTS = (
    Field("Date", "incident_date"),
    Field("System", "system_name"),
    Field("Incident_Type", "incident_type"),
    Field("Count", "incident_count", "bigint"),
)
DELAYS = (
    Field("Date", "delay_date"),
    Field("Corridor", "corridor"),
    Field("Delay_Type", "delay_type"),
    Field("Minutes_Delayed", "minutes_delayed", "bigint"),
)

# Incoming files are organized into one folder per record type.
BY_FOLDER = {"sales": SALES, "incidents": INCIDENTS, "delays": DELAYS}


def with_date_parsing(layout: Layout, date_col: str, date_format: str) -> Layout:
    """Return a copy of ``layout`` that parses ``Date`` into the date column ``date_col`` on read."""
    return tuple(
        (
            Field("Date", date_col, "date", date_format)
            if field.header == "Date"
            else field
        )
        for field in layout
    )
