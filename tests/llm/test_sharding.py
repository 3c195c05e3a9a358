"""Test extendible hashing against a reference implementation that splits buckets one bit at a time."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when, xxhash64

from daybook.llm.sharding import with_shard, write_shards
from daybook.operators import joins
from tests.comparing import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.test_plans import get_query_plan


def split_oversized_shards(rows, max_bytes, prefix=""):
    """Recursively split ``rows`` of (doc ID, size in bytes, hash bit string) into shards by hash prefix."""
    shard_bytes = sum(row[1] for row in rows)
    if shard_bytes <= max_bytes or len({row[2] for row in rows}) == 1:
        return [
            (doc_id, doc_bytes, f"s{prefix}", len(prefix), shard_bytes)
            for doc_id, doc_bytes, _ in rows
        ]
    buckets = {bit: [row for row in rows if row[2][len(prefix)] == bit] for bit in "01"}
    return [
        assignment
        for bit, bucket in buckets.items()
        for assignment in split_oversized_shards(bucket, max_bytes, prefix + bit)
    ]


def expected_shards(docs, max_bytes, key="doc_id"):
    hashed_rows = docs.select(
        "doc_id", "text", xxhash64(key), xxhash64("doc_id", "text")
    ).collect()
    rows = [
        (
            doc_id,
            len((text or "").encode()),
            f"{key_hash % 2**32:032b}{row_hash % 2**64 >> 32:032b}",
        )
        for doc_id, text, key_hash, row_hash in hashed_rows
    ]
    return sorted(split_oversized_shards(rows, max_bytes))


def collect_shards(sharded_df):
    return collect_sorted_rows(
        sharded_df, "doc_id", "n_bytes", "shard", "local_depth", "shard_bytes"
    )


@pytest.fixture
def uneven(documents):
    rng = random.Random(2)
    return documents(
        [
            *EDGE_CASE_TEXTS,
            *("é" * int(rng.paretovariate(1.2) * 10) for _ in range(1500)),
        ]
    )


@pytest.mark.parametrize("limit", [1, 1500, 10**6])
def test_only_oversized_buckets_are_split(uneven, limit):
    actual = collect_shards(with_shard(uneven, limit))

    assert actual == expected_shards(uneven, limit)
    assert all(
        shard_bytes <= limit or shard_bytes == doc_bytes
        for _, doc_bytes, _, _, shard_bytes in actual
    )


def test_shards_are_unchanged_when_hash_directory_is_not_broadcast(uneven, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert collect_shards(with_shard(uneven, 4000)) == expected_shards(uneven, 4000)


def test_rows_with_same_key_are_colocated_unless_over_shard_limit(documents):
    source = when(col("doc_id") % 3 == 0, None).otherwise(col("doc_id") % 50)
    docs = documents(["ten bytes."] * 900).withColumn("source", source)

    sharded_df = with_shard(docs, 400, key="source")

    assert collect_shards(sharded_df) == expected_shards(docs, 400, "source")
    shards_per_source = Counter(
        source
        for source, _ in collect_sorted_rows(
            sharded_df.select("source", "shard").distinct()
        )
    )
    assert shards_per_source.pop(None) >= 8 and set(shards_per_source.values()) == {1}


def test_unsplittable_duplicate_rows_get_dedicated_shard(frame):
    docs = frame(
        "doc_id bigint, text string", *[(1, "abc")] * 10, (2, "abc"), (3, None)
    )
    assert collect_shards(with_shard(docs, 5)) == expected_shards(docs, 5)


def test_adding_rows_only_splits_existing_shards(uneven):
    before = dict(
        collect_sorted_rows(
            with_shard(uneven.where("doc_id < 700"), 5000), "doc_id", "shard"
        )
    )
    after = dict(collect_sorted_rows(with_shard(uneven, 5000), "doc_id", "shard"))
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())


def test_writes_one_file_per_shard_without_python_udfs(uneven, tmp_path):
    sharded_df = with_shard(uneven, 20_000)
    written_df = write_shards(uneven, str(tmp_path / "shards"), 20_000)

    assert collect_sorted_rows(written_df, *sharded_df.columns) == collect_sorted_rows(
        sharded_df
    )
    assert (
        len(written_df.inputFiles())
        == sharded_df.select("shard").distinct().count()
        > 4
    )
    assert not any(
        keyword in get_query_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
