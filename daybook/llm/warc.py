"""Write web pages to WARC archives and read archives back, including corrupt ones.

Tasks open files through PyArrow, which supports local and mounted disks, HDFS and the common object stores.
"""

from __future__ import annotations

import io
import logging
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    sequence,
    sha2,
    unhex,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.folders import Folder
from daybook.llm.frames import text_of
from daybook.llm.warc_records import (
    Extent,
    labelled_digest,
    serialize_record,
    recover_records,
)
from daybook.operators.joins import join_lookup
from daybook.scratch import stage

log = logging.getLogger(__name__)

SPLIT_BYTES = 128 * 2**20
MAX_RECORD_BYTES = 2**30

_PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE | re.MULTILINE
)
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BUFFER_BYTES = 4 * 2**20
_LOOKUP_ROW_BYTES = 256

_EXTENT_SCHEMA = (
    "file string, split bigint, offset bigint, length bigint, damage string, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes bigint, "
    "fields map<string, string>, payload binary"
)


@dataclass(frozen=True)
class ArchiveReadResult:
    """Valid ``records`` and quarantined ``gaps``, which are corrupt byte ranges: ``(file, offset, length, damage)``."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    path: str,
    least_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return a ``(file, n_records)`` manifest.

    Identical payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response and the others become revisit records that reference it and store no payload. A null ``html`` is written
    as an empty payload, and a null or empty ``url`` as ``about:blank``. A page with a null id is always a response,
    and duplicate rows each get a record of the same type. Other columns are ignored, and empty input produces an
    empty folder.

    ``path`` must be a new or empty folder. Each partition is written to a temporary file and renamed on completion,
    so task retries do not duplicate records.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.entries():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    df = pages.select(
        "page_id",
        text_of("url").alias("url"),
        text_of("html").cast("binary").alias("payload"),
    )
    df = df.withColumns(
        {"content": unhex(sha2("payload", 256)), "place": xxhash64("page_id")}
    )
    payload_groups = df.where(octet_length("payload") >= least_revisit_bytes).groupBy(
        "content"
    )
    payload_groups = payload_groups.agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("lowest")
    )
    originals = stage(payload_groups.where("lowest < original").drop("lowest"))
    df = join_lookup(
        df, originals, ["content"], "place", originals.count() * _LOOKUP_ROW_BYTES
    )

    refers_to = when(col("page_id") < col("original"), _record_id("original"))
    records = df.select(_record_id("page_id"), refers_to, "url", "payload").toDF(
        "id", "refers_to", "url", "payload"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(_write_partition, folder.qualified_path(), date, compress)
    return stage(records.mapInArrow(write_fn, "file string, n_records bigint"))


def read_archives(
    spark: SparkSession,
    path: str,
    keep_content: bool = True,
    split_bytes: int = SPLIT_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> ArchiveReadResult:
    """Read the plain or gzipped archives at ``path``, assigning every byte to a valid record or a gap.

    Validation covers a record's gzip checksum, version line, mandatory fields, length, terminator and digest. Each
    record has its ``file``, ``offset`` and ``length``, the main header fields and ``payload_bytes``; for a revisit,
    the payload size and digest describe the referenced payload. ``fields`` and ``payload`` are null unless
    ``keep_content`` is set. Records larger than ``max_record_bytes`` are reported as gaps. Empty files yield no rows.

    A file compressed as a single gzip member can be any size, but one task must decompress it. If it is truncated or
    contains corrupt records, the valid records are kept and the member is also reported as a gap. If the checksum
    is lost to truncation, records are validated as in a plain file. A checksum mismatch rejects the whole member.

    Files are read in splits of ``split_bytes``. Each split finds its first record with the same scan that is used
    to recover from corruption.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    split_offsets = sequence(
        lit(0).cast("bigint"), col("length") - 1, lit(split_bytes).cast("bigint")
    )
    splits = stage(files.select("path", explode(split_offsets).alias("start")))
    split_count, extra_split_count = splits.agg(
        count("*"), count_if(col("start") > 0)
    ).first()
    schema = StructType.fromDDL(_EXTENT_SCHEMA)
    read_fn = partial(
        _read_splits,
        to_arrow_schema(schema),
        split_bytes,
        max_record_bytes,
        keep_content,
    )
    extents = stage(splits.repartition(max(split_count, 1)).mapInArrow(read_fn, schema))
    if extra_split_count:
        extents = _drop_overlaps(extents, split_count)

    gaps = extents.where("damage IS NOT NULL").select(
        "file", "offset", "length", "damage"
    )
    if corrupt_bytes := gaps.agg(F.sum("length")).first()[0]:
        log.warning("quarantined %d damaged bytes of %s", corrupt_bytes, path)
    records = extents.where("damage IS NULL").drop("split", "damage")
    return ArchiveReadResult(
        records, _merge_adjacent_gaps(gaps, split_bytes) if extra_split_count else gaps
    )


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id written by ``write_archives``; return null for any other id."""
    return regexp_extract(record_id_col, f"^<{_PAGE_URN}(.*)>$", 1).try_cast("bigint")


def _record_id(page_id_col: str) -> Column:
    encoded_id = coalesce(url_encode(col(page_id_col).cast("string")), lit("none"))
    return concat(lit(f"<{_PAGE_URN}"), encoded_id, lit(">"))


def _drop_overlaps(extents: DataFrame, split_count: int) -> DataFrame:
    """Drop or trim extents that overlap a record already read in full by an earlier split."""
    end = col("offset") + col("length")
    prev_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_ends = extents.groupBy("file", "split").agg(F.max(end).alias("end"))
    consumed = split_ends.select(
        "file", "split", coalesce(F.max("end").over(prev_splits), lit(0)).alias("taken")
    )
    joined = join_lookup(
        extents, consumed, ["file", "split"], "split", split_count * _LOOKUP_ROW_BYTES
    )
    start = greatest("offset", "taken")
    error_code = coalesce("damage", when(col("offset") < col("taken"), lit("overlap")))
    trimmed_cols = {"offset": start, "length": end - start, "damage": error_code}
    return joined.where(end > col("taken")).withColumns(trimmed_cols).drop("taken")


def _merge_adjacent_gaps(gaps: DataFrame, split_bytes: int) -> DataFrame:
    """Merge gaps that meet at a split boundary. Each split has at most two such gaps."""
    end = col("offset") + col("length")
    at_boundary = (col("offset") % split_bytes == 0) | (end % split_bytes == 0)
    window = Window.partitionBy("file").orderBy("offset")
    gap_start = when(~lag(end).over(window).eqNullSafe(col("offset")), col("offset"))
    parts = (
        gaps.where(at_boundary)
        .withColumn("start", gap_start)
        .withColumn("start", F.max("start").over(window))
    )
    return gaps.where(~at_boundary).union(
        parts.groupBy("file", "start").agg(F.sum("length"), min_by("damage", "offset"))
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a qualified Hadoop path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _write_partition(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, fs_path = _resolve_filesystem(folder)
    file_name = (
        f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' if compress else ''}"
    )
    temp_path = f"{fs_path}/.{file_name}-{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for page in chain([first_page], pages):
            file.write(serialize_record(*_page_record(date, *page), compress))
            record_count += 1
    fs.move(temp_path, f"{fs_path}/{file_name}")
    yield pa.record_batch(
        {"file": [f"{folder}/{file_name}"], "n_records": [record_count]}
    )


def _page_record(
    date: str, record_id: str, refers_to: str | None, url: str, payload: bytes
) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URI_PUNCTUATION) or "about:blank",
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    header = _HTTP_HEADER % len(payload)
    if refers_to:
        return (
            fields | {"WARC-Refers-To": refers_to, "WARC-Profile": _REVISIT_PROFILE},
            header,
        )
    return fields, header + payload


def _read_splits(
    schema: pa.Schema,
    split_bytes: int,
    largest: int,
    keep_content: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = unquote(split["path"])
        start = split["start"]
        fs, fs_path = _resolve_filesystem(path)
        with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as file:
            for extent in recover_records(file, largest, start, start + split_bytes):
                rows.append(
                    {"file": path, "split": start}
                    | _extent_to_row(extent, keep_content)
                )
                buffered_bytes += _LOOKUP_ROW_BYTES + (
                    len(extent.record.block) if extent.record else 0
                )
                if buffered_bytes > _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _extent_to_row(extent: Extent, keep_content: bool) -> dict:
    row = {"offset": extent.offset, "length": extent.length, "damage": extent.damage}
    if not extent.record:
        return row
    fields = extent.record.fields
    header, payload = extent.record.http_parts()
    if fields["warc-type"] == "revisit":
        match = _HTTP_LENGTH.search(header)
        row |= {
            "payload_digest": fields.get("warc-payload-digest"),
            "payload_bytes": match and int(match[1]),
        }
    else:
        row |= {
            "payload_digest": labelled_digest(payload),
            "payload_bytes": len(payload),
        }
    row |= {"record_type": fields["warc-type"], "record_id": fields["warc-record-id"]}
    row |= {
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
    }
    return row | ({"fields": fields, "payload": payload} if keep_content else {})
