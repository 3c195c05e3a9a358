"""Joins that handle skewed keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

BROADCAST_BYTES = 64 * 2**20

# Each block of 2**12 consecutive positions shares a salt, so a small key within one block is not split.
_RUN_BITS = 12
_SALTS_PER_PARTITION = 4


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    position: str,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``rows`` with ``lookup_df``, which must have one row per join key.

    Broadcast the lookup if it is small enough, otherwise fall back to ``join_salted``. Its size is estimated
    from the data unless ``lookup_bytes`` is given.
    """
    if lookup_bytes is None:
        lookup_bytes = (
            lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
        )
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(key), "left")
    return join_salted(rows, lookup_df, key, position)


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], position: str
) -> DataFrame:
    """Left-join ``rows`` with a ``lookup_df`` of any size, which must have one row per join key.

    Rows are salted by their integer ``position``. Each lookup row is replicated only for the salts its key uses.
    """
    salted_df = _with_salt(rows, position)
    salted_lookup_df = (
        salted_df.select(*key, "_salt").distinct().join(lookup_df, list(key))
    )
    return salted_df.join(salted_lookup_df, [*key, "_salt"], "left").drop("_salt")


def filter_unmatched_rows(
    rows: DataFrame,
    reference_df: DataFrame,
    key: Sequence[str],
    position: str = "row_id",
) -> DataFrame:
    """Anti-join ``rows`` against ``reference_df``, preserving duplicates. Null keys never match.

    Only distinct keys are compared. The full rows are then joined to the result on key and salt, so a hot
    key on either side is never shuffled to a single task.
    """
    salted_df = _with_salt(rows, position)
    matched_keys_df = (
        salted_df.select(*key, "_salt")
        .distinct()
        .join(reference_df.select(*key).distinct(), list(key), "left_semi")
    )
    return salted_df.join(matched_keys_df, [*key, "_salt"], "left_anti").select(
        *rows.columns
    )


def _with_salt(rows: DataFrame, position: str) -> DataFrame:
    num_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return rows.withColumn(
        "_salt", pmod(xxhash64(shiftright(position, _RUN_BITS)), lit(num_salts))
    )
