"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only DataFrame functions.

Each row gets a 64-bit hash address, and a shard is the bucket of all addresses with a given prefix. Only buckets
that exceed the size limit are split on their next bit, so as the corpus grows a shard keeps its name and rows
until it overflows. The directory maps each address prefix to the local depth of its bucket. It is built in
levels, each refining only the slots left unresolved by the previous level, so that a single deep bucket does
not double the size of the whole directory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    left,
    lit,
    lpad,
    octet_length,
    rpad,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

from daybook.operators.joins import join_lookup
from daybook.scratch import stage_with_metrics

SHARD_BYTES = 16 * 2**20

_ADDRESS_BITS = 64
_MIN_LEVEL_BITS = 8
_ENTRY_BYTES = 24


@dataclass(frozen=True)
class _DirectoryLevel:
    """One level of directory entries ``(slot, depth, size)``, mapping each address prefix ``slot`` to its bucket."""

    bits: int
    entries: DataFrame
    entry_count: int

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add the bucket ``depth`` and ``size`` for each ``address``, or nulls if this level does not resolve it."""
        slotted = df.withColumn("slot", _leading_bits(self.bits))
        resolved = self.entries.filter(col("depth").isNotNull())
        return join_lookup(
            slotted, resolved, ["slot"], "address", self.entry_count * _ENTRY_BYTES
        ).drop("slot")


def with_shard(
    docs: DataFrame,
    limit: int = SHARD_BYTES,
    key: str = "doc_id",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row to a shard containing at most ``limit`` bytes of UTF-8 text.

    Adds ``n_bytes`` (0 for null or empty text), ``shard`` (``s`` followed by the prefix bits), ``local_depth``
    (the prefix length) and ``shard_bytes``. The upper 32 address bits are hashed from ``key``, so rows with the
    same key, including null, are co-located if they fit. The lower 32 bits are hashed from the id and text, so an
    oversized key is split across shards. A shard exceeds the limit only if all its rows have the same address:
    a single oversized text, or duplicates of one row. Use ``shard_bytes`` to detect such shards.
    """
    return _assign_shards(docs, limit, key, doc_id, text)[0]


def write_shards(
    docs: DataFrame,
    path: str,
    limit: int = SHARD_BYTES,
    key: str = "doc_id",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write the ``with_shard`` output to the new directory ``path``, one Parquet file per shard, and read it back.

    Shards are assigned to partitions by their leading bits, since hash partitioning by name would skew the tasks.
    """
    sharded, total_bytes = _assign_shards(docs, limit, key, doc_id, text)
    bits = (total_bytes // limit).bit_length()
    partition_id = conv(rpad(translate("shard", "s", "0"), 1 + bits, "0"), 2, 10).cast(
        "int"
    )
    sharded.repartitionById(2**bits, partition_id).write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _assign_shards(
    docs: DataFrame, limit: int, key: str, doc_id: str, text: str
) -> tuple[DataFrame, int]:
    """Return the rows with their shard columns, and the total text size in bytes."""
    if limit < 1:
        raise ValueError("a shard must be allowed at least one byte")
    address = shiftleft(xxhash64(key), 32).bitwiseOR(
        shiftrightunsigned(xxhash64(doc_id, text), 32)
    )
    df = docs.select(
        struct("*").alias("row"),
        address.alias("address"),
        coalesce(octet_length(text), lit(0)).cast("bigint").alias("n_bytes"),
        lit(None).cast("struct<depth: int, size: bigint>").alias("bucket"),
    )
    sizes, metrics = stage_with_metrics(
        df.select("address", "n_bytes"), total=F.sum("n_bytes")
    )
    for level in _build_directory_levels(sizes, metrics["total"], limit):
        matched_bucket = when(col("depth").isNotNull(), struct("depth", "size"))
        df = (
            level.look_up(df)
            .withColumn("bucket", coalesce("bucket", matched_bucket))
            .drop("depth", "size")
        )

    depth = col("bucket.depth")
    shard_cols = {
        "n_bytes": col("n_bytes"),
        "shard": concat(
            lit("s"), left(lpad(F.bin("address"), _ADDRESS_BITS, "0"), depth)
        ),
        "local_depth": depth,
        "shard_bytes": col("bucket.size"),
    }
    input_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in shard_cols
    ]
    return (
        df.select(
            *input_cols, *(column.alias(name) for name, column in shard_cols.items())
        ),
        metrics["total"] or 0,
    )


def _build_directory_levels(
    unresolved: DataFrame, total_bytes: int | None, limit: int
) -> Iterator[_DirectoryLevel]:
    """Yield levels, each adding enough bits for the largest unresolved slot. Uniform data needs only one level."""
    bits = 0
    min_depth = 0
    max_slot_bytes = total_bytes
    while max_slot_bytes is not None:
        bits = min(
            _ADDRESS_BITS,
            bits + max(_MIN_LEVEL_BITS, (max_slot_bytes // limit).bit_length() + 1),
        )
        entries, metrics = stage_with_metrics(
            _build_directory_entries(unresolved, min_depth, bits, limit),
            count=count("*"),
            fullest=F.max(when(col("depth").isNull(), col("size"))),
        )
        level = _DirectoryLevel(bits, entries, metrics["count"])
        max_slot_bytes = metrics["fullest"]
        yield level
        unresolved = (
            level.look_up(unresolved)
            .filter(col("depth").isNull())
            .select("address", "n_bytes")
        )
        min_depth = bits + 1


def _build_directory_entries(
    unresolved: DataFrame, min_depth: int, bits: int, limit: int
) -> DataFrame:
    """Map each occupied slot to its shallowest enclosing bucket that needs no split. Depth is null if none exists."""
    slots = unresolved.groupBy(_leading_bits(bits).alias("slot")).agg(
        F.sum("n_bytes").alias("own"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    paths = slots.withColumn("depth", explode(sequence(lit(min_depth), lit(bits))))
    paths = paths.withColumn(
        "prefix", call_function("shiftrightunsigned", col("slot"), bits - col("depth"))
    )
    buckets = paths.groupBy("depth", "prefix").agg(
        F.sum("own").alias("size"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )

    def needs_split(size: Column, min_address: Column, max_address: Column) -> Column:
        return (size > limit) & (min_address != max_address)

    sibling_window = Window.partitionBy("depth", shiftrightunsigned("prefix", 1))
    parent_stats = (
        agg.over(sibling_window)
        for agg in (F.sum("size"), F.min("lowest"), F.max("highest"))
    )
    flagged = buckets.select(
        "depth",
        "prefix",
        "size",
        ((col("depth") == min_depth) | needs_split(*parent_stats)).alias("exists"),
        needs_split(col("size"), col("lowest"), col("highest")).alias("splits"),
    )
    leaves = flagged.filter(col("exists") & (~col("splits") | (col("depth") == bits)))
    slot_buckets = paths.join(leaves, ["depth", "prefix"])
    return slot_buckets.select(
        "slot", when(~col("splits"), col("depth")).alias("depth"), "size"
    )


def _leading_bits(bits: int) -> Column:
    return shiftrightunsigned("address", _ADDRESS_BITS - bits)
