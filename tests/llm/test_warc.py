"""Tests for lossless WARC round trips and recovery from corrupt archives. All corruption is synthetic."""

import gzip
import io
import itertools
import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from daybook.llm import warc_records
from daybook.llm.warc import parse_page_id, read_archives, write_archives
from daybook.llm.warc_records import serialize_record, recover_records
from daybook.operators import joins
from tests.comparing import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_long_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(number, block=None, compress=False):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:page:{number}>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return serialize_record(
        fields,
        random.Random(number).randbytes(150) if block is None else block,
        compress,
    )


def salvage_bytes(content, max_record_bytes=10**6):
    return list(recover_records(io.BytesIO(content), max_record_bytes))


def get_page_ids_or_damage(extents):
    return [
        extent.damage
        or int(extent.record.fields["warc-record-id"][len("<urn:page:") : -1])
        for extent in extents
    ]


def compute_extents(parts):
    return list(zip(itertools.accumulate(map(len, parts), initial=0), map(len, parts)))


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"no archive at all", "no_version_line"),
        (record(9)[:40], "bad_header"),
        (record(9).replace(b"WARC-Date", b"Some-Date"), "bad_header"),
        (record(9).replace(b"Length: 150", b"Length: 200"), "wrong_length"),
        (record(9).replace(b"Length: 150", b"Length: 99999"), "truncated"),
        (record(9, b"right").replace(b"right", b"wrong"), "wrong_digest"),
        (record(9, compress=True)[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(b"a sound member without a record"), "no_version_line"),
        (record(9, bytes(2 * 10**6), compress=True), "too_large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_exact_byte_range_for_each_validation_failure(damaged, reason):
    parts = [record(1), damaged, record(2, compress=True), record(3)]
    extents = salvage_bytes(b"".join(parts))
    assert [(extent.offset, extent.length) for extent in extents] == compute_extents(
        parts
    )
    assert [extent.damage for extent in extents] == [None, reason, None, None]


@settings(deadline=None, max_examples=400)
@given(st.booleans(), st.integers(0, 2000), st.integers(0, 500), st.binary(max_size=20))
def test_recovers_all_records_outside_corrupted_range(
    compress, start, num_removed, inserted_bytes
):
    parts = [record(number, compress=compress) for number in range(6)]
    original = b"".join(parts)
    corrupted = original[:start] + inserted_bytes + original[start + num_removed :]

    extents = salvage_bytes(corrupted)

    chunks = [
        corrupted[extent.offset : extent.offset + extent.length] for extent in extents
    ]
    assert b"".join(chunks) == corrupted
    intact_indices = {
        n
        for n, (offset, size) in enumerate(compute_extents(parts))
        if offset + size <= start or offset >= start + num_removed
    }
    assert {parts[number] for number in intact_indices} <= {
        chunk for chunk, extent in zip(chunks, extents) if extent.record
    }


def test_parses_format_variations_from_other_writers():
    folded_header = b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID:<a>\r\nWARC-Date: d\r\nNote: one\r\n two\r\n"
    extents = salvage_bytes(
        gzip.compress(record(1) + folded_header + b"Content-Length: 0\r\n\r\n\r\n\r\n")
    )
    assert [extent.record.fields.get("note") for extent in extents] == [None, "one two"]


@pytest.fixture(params=[2**20, 0], ids=["held", "streamed"])
def held_or_streamed(request, monkeypatch):
    monkeypatch.setattr(warc_records, "HELD_MEMBER_BYTES", request.param)


def test_whole_file_gzip_yields_same_records_as_uncompressed(held_or_streamed):
    rng = random.Random(0)
    original = b"".join(
        record(number, rng.randbytes(rng.choice([0, 100, 20_000])))
        for number in range(12)
    )
    for _ in range(100):
        start = rng.randrange(len(original))
        corrupted = (
            original[:start]
            + rng.randbytes(rng.choice([1, 30_000]))
            + original[start + rng.randrange(500) :]
        )
        compressed, uncompressed_extents = gzip.compress(corrupted, 1), salvage_bytes(
            corrupted
        )

        *extents, gap, next_extent = salvage_bytes(compressed + record(99))

        assert [extent.record for extent in extents] == [
            extent.record for extent in uncompressed_extents if extent.record
        ]
        assert gap.damage == next(
            extent.damage for extent in uncompressed_extents if extent.damage
        )
        assert {(extent.offset, extent.length) for extent in (*extents, gap)} == {
            (0, next_extent.offset)
        }


def test_truncated_gzip_member_preserves_complete_records_and_later_members(
    held_or_streamed,
):
    truncated = gzip.compress(
        b"".join(record(number, bytes(1000)) for number in range(6)), compresslevel=0
    )[:-1500]
    assert get_page_ids_or_damage(salvage_bytes(truncated)) == [0, 1, 2, 3, "truncated"]
    assert get_page_ids_or_damage(
        salvage_bytes(truncated + record(9, compress=True))
    ) == [0, 1, 2, 3, "truncated", 9]


def test_checksum_mismatch_rejects_all_records_in_gzip_member(held_or_streamed):
    assert get_page_ids_or_damage(
        salvage_bytes(gzip.compress(record(1) + record(2))[:-8] + bytes(8))
    ) == ["bad_gzip"]


def test_reads_large_gzip_member_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc_records, "HELD_MEMBER_BYTES", 10**5)
    file = io.BytesIO(
        gzip.compress(record(1, random.Random(0).randbytes(50_000)) * 400, 1)
    )
    tracemalloc.start()
    try:
        valid_flags = [
            extent.damage is None for extent in recover_records(file, largest=60_000)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert valid_flags == [True] * 400 and peak_bytes < 10**6


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_losslessly(spark, frame, tmp_path, compress):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        record(1, b"inner").decode(),
        "\r\n\r\n",
        make_long_text(),
    ]
    pages_df = frame(
        PAGES_SCHEMA,
        *((n, f"http://a.example/{n} é\r\n", text) for n, text in enumerate(texts)),
    ).repartition(3)
    output_dir = tmp_path / "in + 100%"

    files_df = write_archives(pages_df, str(output_dir), compress=compress)
    archive = read_archives(spark, str(output_dir))

    actual = collect_sorted_rows(
        archive.records.select(parse_page_id("record_id"), "target_uri", "payload")
    )
    assert actual == [
        (n, f"http://a.example/{n}%20%C3%A9%0D%0A", text.encode())
        for n, text in enumerate(texts)
    ]
    assert archive.gaps.isEmpty()
    assert collect_sorted_rows(files_df) == collect_sorted_rows(
        archive.records.groupBy("file").count()
    )
    for file in output_dir.iterdir():
        assert (gzip.decompress if compress else bytes)(file.read_bytes()).startswith(
            b"WARC/1.1\r\n"
        )


@pytest.mark.parametrize(
    ("least", "broadcast_bytes", "empty_refers_to"), [(0, 0, 5), (1, 2**20, None)]
)
def test_duplicates_become_revisit_records_referencing_max_page_id(
    spark, frame, tmp_path, monkeypatch, least, broadcast_bytes, empty_refers_to
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(page_id, "u", "ab") for page_id in (-1, 2, 3, 3, None)] + [
        (4, None, None),
        (5, "", ""),
    ]
    pages_df = frame(PAGES_SCHEMA, *rows).withColumns(
        {name: lit(0) for name in ("payload", "content", "original", "place")}
    )

    write_archives(pages_df, str(tmp_path), least_revisit_bytes=least)

    records_df = read_archives(spark, str(tmp_path)).records
    result_df = records_df.select(
        parse_page_id("record_id"),
        parse_page_id("refers_to"),
        "payload_bytes",
        "payload",
    )
    assert collect_sorted_rows(result_df) == [
        *[(-1, 3, 2, b""), (2, 3, 2, b""), (3, None, 2, b"ab"), (3, None, 2, b"ab")],
        *[(4, empty_refers_to, 0, b""), (5, None, 0, b""), (None, None, 2, b"ab")],
    ]


@pytest.mark.parametrize("split_bytes", [333, 2**20])
def test_records_and_gaps_are_independent_of_split_size(
    spark, tmp_path, caplog, split_bytes
):
    nested_record = record(
        2, bytes(400) + record(70) + record(71, compress=True) + bytes(400)
    )
    parts = [
        b"?",
        record(1),
        nested_record,
        bytes(900),
        record(3, compress=True),
        record(4),
        record(5, compress=True)[:-9],
    ]
    (tmp_path / "damaged.warc").write_bytes(b"".join(parts))
    (tmp_path / "empty.warc").touch()

    archive = read_archives(spark, str(tmp_path), split_bytes=split_bytes)

    extents = compute_extents(parts)
    assert collect_sorted_rows(archive.records, "offset", "length") == [
        extents[n] for n in (1, 2, 4, 5)
    ]
    reasons = {0: "no_version_line", 3: "no_version_line", 6: "truncated"}
    assert collect_sorted_rows(archive.gaps, "offset", "length", "damage") == [
        (*extents[n], reason) for n, reason in reasons.items()
    ]
    assert (
        f"quarantined {sum(len(parts[n]) for n in reasons)} damaged bytes"
        in caplog.text
    )


@pytest.mark.parametrize("split_bytes", [1000, 2**20])
def test_truncated_single_member_archive_yields_records_without_duplicates(
    spark, tmp_path, split_bytes
):
    truncated = gzip.compress(b"".join(map(record, range(20))))[:-60]
    (tmp_path / "cut.warc.gz").write_bytes(truncated)

    archive = read_archives(spark, str(tmp_path), split_bytes=split_bytes)

    assert collect_sorted_rows(archive.records.select(parse_page_id("record_id"))) == [
        (number,) for number in range(19)
    ]
    assert collect_sorted_rows(archive.gaps, "offset", "length", "damage") == [
        (0, len(truncated), "truncated")
    ]


def test_write_handles_empty_input_and_rejects_non_empty_directory(
    spark, frame, tmp_path
):
    assert write_archives(frame(PAGES_SCHEMA), str(tmp_path / "new")).isEmpty()
    assert read_archives(spark, str(tmp_path / "new")).records.isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(frame(PAGES_SCHEMA), str(tmp_path))
