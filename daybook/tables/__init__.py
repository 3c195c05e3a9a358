"""Parquet tables in Spark's catalog, with one class per write pattern.

- ``AppendTable`` appends every row of each load.
- ``KeyedTable`` stores one row per key.
- ``SnapshotTable`` is fully overwritten.
- ``TotalsTable`` maintains running totals.

Any Spark user can read them by name, and ``Table`` opens any table type for reading.
Each table supports only one writer at a time.
"""

from daybook.tables.append import AppendTable, Load
from daybook.tables.catalog import Table
from daybook.tables.keyed import KeyedTable
from daybook.tables.snapshot import SnapshotTable
from daybook.tables.totals import TotalsTable

__all__ = ["AppendTable", "KeyedTable", "Load", "SnapshotTable", "Table", "TotalsTable"]
