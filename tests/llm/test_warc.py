"""Test writing, normalising and reading WARC archives, verifying the raw bytes with gzip."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from gaugecast.llm import warc
from gaugecast.llm.warc_records import create_file, format_record
from tests.helpers import collect_by_key
from tests.llm.corpus import pages, generate_prose, collect_sorted_rows, table

WARC_LIKE_CONTENT = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né漢"
ROWS = [
    (1, "https://a.example/", "same"),
    (7, "https://b.example/", "same"),
    (3, "https://c.example/\r\nWARC-Type: forged", "same"),
    (None, "https://d.example/", "same"),
    (4, None, None),
    (5, "https://e.example/", ""),
    (6, "https://f.example/", WARC_LIKE_CONTENT),
    (6, "https://f.example/", WARC_LIKE_CONTENT),
    (8, "https://g.example/", generate_prose(1, 300_000)),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip(spark, folder, rows, **options):
    manifest = warc.write_archives(
        pages(spark, rows), str(folder / "streams"), **options
    )
    warc.normalize_archives(manifest, str(folder / "seekable"))
    return warc.read_captures(
        spark, str(folder / "seekable"), split_bytes=500
    ).collect()


def test_duplicate_payloads_become_revisits_of_largest_page_id(spark, tmp_path):
    captures = round_trip(spark, tmp_path, ROWS)
    assert len(captures) == len(ROWS)
    page_id_by_record = {capture.record_id: capture.page_id for capture in captures}
    revisits = {
        c.page_id: page_id_by_record[c.refers_to]
        for c in captures
        if c.record_type == "revisit"
    }
    assert revisits == {"1": "7", "3": "7", None: "7", "4": "5"}
    html_by_page = {page_id and str(page_id): html for page_id, _, html in ROWS}
    for capture in captures:
        html = html_by_page[capture.page_id]
        assert capture.payload_digest == digest(html)
        assert capture.payload == (
            None if capture.page_id in revisits else html.encode()
        )
    urls = {capture.page_id: capture.url for capture in captures}
    assert (urls["3"], urls["4"]) == (
        "https://c.example/%0D%0AWARC-Type: forged",
        "about:blank",
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    captures = round_trip(spark, tmp_path, ROWS[:6], min_revisit_bytes=1)
    assert {c.page_id for c in captures if c.record_type == "response"} == {
        "7",
        "4",
        "5",
    }


def test_archives_roll_over_and_never_overwrite_existing_output(spark, tmp_path):
    pages_df = pages(
        spark, [(n, "u", generate_prose(n, 60_000)) for n in range(3)]
    ).coalesce(1)
    options = {"archive_bytes": 1000, "captured_at": datetime(2024, 5, 6, tzinfo=UTC)}
    manifest = warc.write_archives(pages_df, str(tmp_path / "out"), **options)
    assert [row.records for row in manifest.collect()] == [1, 1, 1]
    for path in (tmp_path / "out").glob("*.warc.gz"):
        assert b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n" in gzip.decompress(
            path.read_bytes()
        )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path / "out"))


def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path):
    record_types = ["warcinfo", "request", "response", "response"]
    records = [
        format_record(
            {"WARC-Type": record_type, "X-Folded": "a"},
            generate_prose(n, 5000).encode(),
        )
        for n, record_type in enumerate(record_types)
    ]
    records[0] = records[0].replace(
        b"X-Folded: a", b"X-Folded: a\r\n\tContent-Length: 1"
    )
    archive = b"".join(records)
    files = {
        "whole": gzip.compress(archive),
        "cut_anywhere": gzip.compress(archive[:777]) + gzip.compress(archive[777:]),
        "truncated": gzip.compress(archive)[:-3000],
        "not_gzip": b"plain text",
        "empty": b"",
    }
    (tmp_path / "landed").mkdir()
    for name, content in files.items():
        (tmp_path / "landed" / f"{name}.warc.gz").write_bytes(content)
    archives_df = warc.list_archives(spark, str(tmp_path / "landed"))
    output_dir = tmp_path / "seekable"
    null_path_df = table(spark, pa.schema({"archive": pa.string()}), [(None,)])
    manifest = warc.normalize_archives(
        archives_df.union(archives_df).union(null_path_df), str(output_dir)
    )
    assert {
        source.rpartition("/")[2].partition(".")[0]: (
            row.records,
            row.error is not None,
        )
        for source, row in collect_by_key(manifest, "source").items()
    } == {
        "whole": (4, False),
        "cut_anywhere": (4, False),
        "truncated": (3, True),
        "not_gzip": (0, True),
    }

    indexed_records = {}
    for entry in warc.read_index(spark, str(output_dir)).orderBy("offset").collect():
        member = (output_dir / entry.archive).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        indexed_records.setdefault(entry.archive.partition("-")[0], []).append(
            gzip.decompress(member)
        )
    assert indexed_records == {
        "whole": records,
        "cut_anywhere": records,
        "truncated": records[:3],
    }
    assert warc.read_captures(spark, str(output_dir)).count() == 5


def test_nonstandard_responses_preserve_full_payloads(spark, tmp_path):
    body = b"\nfirst\r\n\r\nsecond\n\nthird"
    responses = {
        "strict": ("application/http", b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n" + body),
        "line-feeds": ("application/http", b"HTTP/1.0 200 OK\nServer: a\n\n" + body),
        "mixed": (
            "Application/HTTP; msgtype=response",
            b"HTTP/1.0 200 OK\nA: b\n\r\n" + body,
        ),
        "no-head": ("application/http", body),
        "not-http": ("text/dns", body),
        "only-head": ("application/http", b"HTTP/1.1 204 No Content\r\n"),
    }
    archive = b"".join(
        format_record(
            {
                "WARC-Type": "response",
                "WARC-Target-URI": f"<{url}>",
                "Content-Type": content_type,
            },
            block,
        )
        for url, (content_type, block) in responses.items()
    )
    (tmp_path / "loose.warc.gz").write_bytes(gzip.compress(archive))
    warc.normalize_archives(
        warc.list_archives(spark, str(tmp_path)), str(tmp_path / "out")
    )
    captures = warc.read_captures(spark, str(tmp_path / "out"))
    expected = dict.fromkeys(responses, body) | {"only-head": b""}
    assert dict(captures.select("url", "payload").collect()) == expected


@pytest.mark.usefixtures("as_if_large")
def test_each_capture_resolves_to_at_most_one_response(spark):
    columns = ("record_type", "record_id", "refers_to", "page_id", "response")
    rows = [
        *[("response", "<a>", None, "1", "extra")] * 2,
        ("response", None, None, "2"),
        ("response", "<b>", None, "3"),
        ("response", "<b>", None, "4"),
        *[("revisit", "<c>", "<a>", "5")] * 2,
        ("revisit", "<d>", "<b>", "6"),
        ("revisit", "<e>", "<elsewhere>", "7"),
        ("revisit", "<f>", None, "8"),
        (None, "<g>", "<a>", "9"),
    ]
    captures = table(spark, pa.schema(dict.fromkeys(columns, pa.string())), rows)
    resolved = warc.resolve_revisits(captures, "page_id").select(
        "page_id", "response.page_id"
    )
    assert collect_sorted_rows(resolved) == list(
        zip("11234556789", [*"11234114", None, None, None])
    )
    assert warc.resolve_revisits(captures.limit(0), "page_id").isEmpty()


def test_partial_file_from_failed_write_is_not_listed(spark, tmp_path):
    with pytest.raises(RuntimeError), create_file(
        (tmp_path / "lost.warc.gz").as_uri()
    ) as file:
        file.write(b"half")
        raise RuntimeError("stopped on purpose")
    assert collect_sorted_rows(warc.list_archives(spark, str(tmp_path))) == []


def test_empty_input(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == []
