"""Fixtures for building document DataFrames from plain text and writing small test corpora."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm.corpus import SCHEMAS
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, prose


@pytest.fixture
def documents(frame) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds a three-partition DataFrame of ``doc_id`` (0-based) and ``text``."""
    return lambda texts: frame(
        "doc_id bigint, text string", *enumerate(texts)
    ).repartition(3)


@pytest.fixture
def write_corpus(spark, tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes a corpus directory from rows per table. Omitted tables are written empty."""

    def write_tables(**tables: list[tuple]) -> str:
        for name, schema_ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


@pytest.fixture(params=["small", "odd", "empty"])
def corpus_dir(request: pytest.FixtureRequest, write_corpus, small_dir: str) -> str:
    if request.param != "odd":
        return small_dir if request.param == "small" else write_corpus()
    rng = random.Random(5)
    samples = [
        (prose(rng, 40, language), language) for language in SYLLABLES for _ in range(4)
    ]
    rows = [
        *samples,
        *samples[:2],
        *((text, rng.choice([None, "north"])) for text in EDGE_CASE_TEXTS),
    ]
    ids = [-(2**63), 2**63 - 1, *range(len(rows) - 2)]
    return write_corpus(
        documents=[(doc_id, *row) for doc_id, row in zip(ids, rows)],
        labels=[(doc_id, rng.choice([1, 1, 0, None])) for doc_id in ids[:12]],
        benchmark=[
            (10, samples[0][0]),
            (9, samples[0][0][20:150]),
            (9, "ONE, two"),
            (3, None),
            (4, "?"),
            (None, "go"),
        ],
        pages=[
            (doc_id, rng.choice([None, "", "http://a.example/ü\r\n"]), row[0])
            for doc_id, row in zip(ids, rows)
        ],
    )
