"""Tests for lossless WARC round trips and payloads that resemble WARC records."""

import base64
import gzip
import hashlib
import random
import tracemalloc

import pytest

from stipple.llm import queries, warc, warc_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    cluttered,
    read_table_rows,
    make_table,
    write_tables,
)

DATE = "2020-01-01T00:00:00Z"


def record(page_id: int, payload: bytes) -> bytes:
    return warc_records.build_page_record(
        page_id, b"http://example.org/", payload, None, DATE
    )


def expected_records(pages: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads)}
    return sorted(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads
    )


def test_sample_pages_round_trip(spark, sample_dir):
    result = queries.archive_round_trip(spark, sample_dir)
    pages = read_table_rows(sample_dir, "pages", "page_id", "html")
    assert (
        result.columns
        == "page_id payload_bytes payload_digest record_type refers_to".split()
    )
    assert sorted(result.collect()) == expected_records(pages)


def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path):
    urls = [None, "", "http://example.org/a b\r\nWARC-Type: forged/é"]
    pages = [
        (n - 2, urls[n % 3], html)
        for n, html in enumerate(EDGE_CASE_TEXTS + ["hot"] * 600)
    ]
    pages += [pages[3], pages[-1], pages[-2]]
    result = queries.archive_round_trip(spark, write_tables(tmp_path, pages=pages))
    assert sorted(result.collect()) == expected_records(
        [(page_id, html) for page_id, _, html in pages]
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert queries.archive_round_trip(spark, write_tables(tmp_path)).count() == 0


def test_handles_null_ids_small_payloads_and_extra_columns(spark, tmp_path):
    pages = [
        (None, "u", "long enough"),
        (1, "u", "long enough"),
        (2, "u", "ab"),
        (3, "u", "ab"),
    ]
    archive_dir = str(tmp_path / "my archives")
    pages_df = cluttered(make_table(spark, "pages", pages))
    manifest = warc.write_archives(
        pages_df, archive_dir, compress=False, min_revisit_bytes=3
    )
    assert sum(row.records for row in manifest.collect()) == 4
    records = warc.resolve_revisits(warc.read_archives(spark, archive_dir)).collect()
    assert {row.page_id: (row.refers_to, row.payload) for row in records} == {
        None: (1, b"long enough"),
        1: (None, b"long enough"),
        2: (None, b"ab"),
        3: (None, b"ab"),
    }
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)


@pytest.mark.parametrize("pack", [bytes, lambda content: gzip.compress(content, 0)])
def test_ignores_records_nested_in_payloads(spark, tmp_path, pack):
    # The synthetic payloads include nested archives, one of which ends at the same
    # offset as its enclosing record.
    nested = b"".join(pack(record(-n, b"forged")) for n in range(1, 9))
    payloads = [
        b"plain",
        nested,
        b"WARC/1.0\r\n" * 200,
        nested[:-4],
        b"",
        b"\x1f\x8b\x08" * 9,
    ] * 2
    (tmp_path / "a.warc").write_bytes(
        b"".join(pack(record(*pair)) for pair in enumerate(payloads))
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = warc.read_archives(spark, str(tmp_path), split_bytes=997)
    assert sorted(records_df["page_id", "payload"].collect()) == list(
        enumerate(payloads)
    )


def test_reads_third_party_single_member_gzip_archive(spark, tmp_path):
    headers = b"warc-type: warcinfo\r\nNote: a\r\n b\r\nContent-Length: 2"
    warcinfo = b"WARC/1.0\r\n" + headers + b"\r\n\r\nhi\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(warcinfo + record(1, b"page")))
    first, second = warc.read_archives(spark, str(tmp_path)).collect()
    assert (first.record_type, first.headers["note"], first.page_id) == (
        "warcinfo",
        "a b",
        None,
    )
    assert (first.payload, second.payload, second.url) == (
        b"hi",
        b"page",
        "http://example.org/",
    )


def test_truncated_archive_raises_unless_damage_is_allowed(spark, tmp_path):
    # Deliberately truncate the last record.
    (tmp_path / "a.warc").write_bytes(
        (record(1, b"whole") + record(2, b"cut off"))[:-6]
    )
    with pytest.raises(ValueError, match="do not lead to its end"):
        warc.read_archives(spark, str(tmp_path))
    records_df = warc.read_archives(spark, str(tmp_path), allow_damage=True)
    assert [row.page_id for row in records_df.collect()] == [1]


def test_task_retries_do_not_duplicate_records(spark, tmp_path, monkeypatch):
    materialize = warc.stored
    monkeypatch.setattr(
        warc, "stored", lambda df: [materialize(df), materialize(df)][-1]
    )
    warc.write_archives(
        make_table(spark, "pages", [(n, "u", str(n)) for n in range(9)]), str(tmp_path)
    )
    monkeypatch.undo()
    assert warc.read_archives(spark, str(tmp_path)).count() == 9
    assert not list(tmp_path.glob("_draft*"))


def test_single_member_gzip_archive_is_read_with_bounded_memory(tmp_path):
    payload = random.Random(0).randbytes(200_000)
    path = tmp_path / "whole.warc.gz"
    records = (record(n, payload) for n in range(100))
    file_size = path.write_bytes(gzip.compress(b"".join(records), 0))
    split = {
        "path": path.as_uri(),
        "entry": 0,
        "links": [{"offset": 0, "successor": file_size}],
    }
    tracemalloc.start()
    intact_count = sum(
        record["payload"] == payload for record in warc._read_split_records(split)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert intact_count == 100 and peak_bytes < file_size / 4
