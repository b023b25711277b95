"""The test pages are synthetic; some mimic WARC headers, and some archives are truncated."""

import io
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from pricetide.llm import queries
from pricetide.llm.queries_sql import ARCHIVED_PAGES
from pricetide.llm.warc import describe_payloads, read_warc, write_warc
from pricetide.llm.warc_format import parse_archive
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, run_duckdb_query, table

BIG, SMALL = "é" * 500, "x" * 999
EDGE_CASE_PAGES = [
    *(
        (100 + n, f"http://example.org/{n}", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *((n, f"http://example.org/big{n}", BIG) for n in (3, 9, 9, 5, 5, None, -1)),
    (9, "http://example.org/another", BIG),
    (20, None, SMALL),
    (21, "", SMALL),
    (
        22,
        "http://example.org/a b\r\nWARC-Type: x/é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n",
    ),
    (None, None, generate_text(0, 60_000)),
]


def make_pages_df(spark, rows: list[tuple]):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module")
def archives(spark, corpus_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "archives"
    pages_df = queries.read_corpus(spark, corpus_folder, "pages")
    write_warc(
        pages_df, str(folder), datetime(2024, 5, 1, tzinfo=UTC), archive_bytes=100_000
    )
    return folder


@pytest.mark.parametrize("rows", [[], EDGE_CASE_PAGES[:1], EDGE_CASE_PAGES])
def test_edge_case_pages_round_trip_and_match_sql(spark, tmp_path, rows):
    write_warc(make_pages_df(spark, rows), str(tmp_path / "new folder"))
    records_df = read_warc(spark, str(tmp_path / "new folder"))
    assert_same_rows(
        describe_payloads(records_df),
        run_duckdb_query(ARCHIVED_PAGES, pages=make_pages_df(spark, rows)),
    )
    payloads = {
        payload for (payload,) in collect_sorted_rows(records_df, "payload")
    } - {None}
    assert payloads == {(html or "").encode() for *_, html in rows}
    for (url,) in collect_sorted_rows(records_df.filter("page_id = 22"), "url"):
        assert url == "http://example.org/a%20b%0D%0AWARC-Type:%20x/%C3%A9"


def test_archived_pages_match_sql_on_corpus(spark, corpus_folder):
    expected = run_duckdb_query(
        ARCHIVED_PAGES, pages=queries.read_corpus(spark, corpus_folder, "pages")
    )
    assert_same_rows(queries.archived_pages(spark, corpus_folder), expected)


def test_archives_are_compatible_with_plain_zstandard_reader(spark, archives):
    files = sorted(archives.glob("part-*"))
    content = files[0].read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert len(files) > 1 and magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)

    frames = [
        content[offset:]
        for (offset,) in collect_sorted_rows(read_warc(spark, str(files[0])), "offset")
    ]
    records = [decompressor.decompress(frame) for frame in frames]
    assert {zstandard.get_frame_parameters(f).dict_id for f in frames} == {
        dictionary.dict_id()
    }
    assert all(
        record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") for record in records
    )
    assert all(
        b"\r\nWARC-Date: 2024-05-01T00:00:00Z\r\n" in record for record in records
    )
    decompressed = decompressor.stream_reader(
        io.BytesIO(content), read_across_frames=True
    ).read()
    assert decompressed == b"".join(records)
    assert len(frames[0]) < 0.8 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_truncated_or_corrupt_archive_raises(archives):
    content = min(archives.glob("part-*")).read_bytes()
    with pytest.raises(ValueError, match="ends inside the record"):
        list(parse_archive(content[:-40]))
    with pytest.raises(zstandard.ZstdError):
        list(parse_archive(content[:-40] + bytes([content[-40] ^ 1]) + content[-39:]))
