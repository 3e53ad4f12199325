"""Tests for reading and writing WARC files. Pages and archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import random
import shutil
import tracemalloc
import zlib
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from layover import session
from layover.llm import queries
from layover.llm.warc import archives, pages, streams
from tests.support import read_rows, collect_sorted

NESTED_WARC_PAYLOAD = (
    "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nb\r\n\r\n\x00\x00 梦"
)
LARGE_PAYLOAD = random.Random(0).randbytes(150_000).hex()
ROWS = [
    (1, "http://example.org/a", "same"),
    (3, "http://example.org/b c\r\nWARC-Type: forged", "same"),
    (2, None, "same"),
    (None, "", "same"),
    (4, "u", None),
    (5, "u", ""),
    (6, "u", NESTED_WARC_PAYLOAD),
    (7, "u", LARGE_PAYLOAD),
    (8, "u", LARGE_PAYLOAD),
    (8, "u", LARGE_PAYLOAD),
    (9, "u", "x" * 2 * archives.CHUNK_BYTES),
]
DIGEST_COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type")


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_pages_df(spark, rows):
    df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(
            ("key", "Payload", "page", "original", "uses", "header"), F.lit("extra")
        )
    )


def expected_records(rows, min_revisit_bytes: int = 0) -> list[tuple]:
    ids_by_payload = defaultdict(list)
    for page_id, _, html in rows:
        ids_by_payload[(html or "").encode()].append(page_id)
    records = []
    for payload, page_ids in ids_by_payload.items():
        original_id = max(page_ids, key=lambda x: (x is not None, x))
        for page_id in page_ids:
            type_and_ref = (
                ("response", None)
                if page_id == original_id or len(payload) < min_revisit_bytes
                else ("revisit", original_id)
            )
            records.append((page_id, len(payload), sha1(payload), *type_and_ref))
    return sorted(records, key=repr)


def read_gzip_members(archive_dir: Path):
    """Yield (header fields, payload) for each gzip member in a directory's archives, without using the reader under test."""
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            remaining = decompressor.unused_data
            assert (
                decompressor.eof
                and version == "WARC/1.1"
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            yield fields, block[:-4].partition(b"\r\n\r\n")[2]


def record(block: bytes, record_id: str, *fields: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-record-id: <{record_id}>",
        *fields,
        f"CONTENT-LENGTH: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    pages.archive(make_pages_df(spark, ROWS), str(archive_dir))
    return archive_dir


def test_writes_standard_warc_with_one_gzip_member_per_record(written):
    members = list(read_gzip_members(written))
    html_by_id = {page_id: (text or "").encode() for page_id, _, text in ROWS}
    payloads = {fields["WARC-Record-ID"]: payload for fields, payload in members}
    assert len(members) == len(ROWS) and len(payloads) == len(set(ROWS))
    for fields, payload in members:
        expected_payload = html_by_id[
            int(fields["Page-ID"]) if "Page-ID" in fields else None
        ]
        assert fields["WARC-Payload-Digest"] == f"sha1:{sha1(expected_payload)}"
        if fields["WARC-Type"] == "revisit":
            assert (payload, payloads[fields["WARC-Refers-To"]]) == (
                b"",
                expected_payload,
            )
        else:
            assert (fields["WARC-Type"], payload) == ("response", expected_payload)


def test_chunks_have_bounded_size_and_running_digest(spark, written):
    chunks = archives.read(spark, str(written), chunk_bytes=7001)
    buffers = defaultdict(bytes)
    columns = (
        "archive",
        "offset",
        "chunk_no",
        "data",
        "payload_bytes",
        "payload_digest",
    )
    for *key, chunk_no, data, size, digest in sorted(collect_sorted(chunks, *columns)):
        assert len(buffers[*key]) == 7001 * chunk_no and len(data) <= 7001
        buffers[*key] += data
        assert (size, digest) == (len(buffers[*key]), sha1(buffers[*key]))
    assert sorted(buffers.values()) == sorted(
        payload for _, payload in read_gzip_members(written)
    )
    records = pages.records(chunks)
    assert collect_sorted(
        records, *DIGEST_COLUMNS, "original_page_id"
    ) == expected_records(ROWS)
    assert collect_sorted(records.select("fault").distinct()) == [(None,)]


def test_rewrites_shuffled_chunks_and_reports_dangling_revisits(
    spark, written, tmp_path
):
    chunks = archives.read(spark, str(written), 5000).filter(
        ~archives.field("Page-ID").eqNullSafe("3")
    )
    archives.write(
        archives.repartition_chunks(chunks.repartition(5), 2), f"{tmp_path}/copy"
    )
    expected_members = [
        member
        for member in read_gzip_members(written)
        if member[0].get("Page-ID") != "3"
    ]
    assert sorted(read_gzip_members(tmp_path / "copy"), key=repr) == sorted(
        expected_members, key=repr
    )
    invalid_df = pages.records(archives.read(spark, f"{tmp_path}/copy")).dropna(
        subset="fault"
    )
    assert collect_sorted(invalid_df, "page_id", "fault", "payload_bytes") == [
        (page, "dangling", None) for page in (1, 2, None)
    ]


def test_handles_skewed_payloads_small_payloads_and_empty_input(spark, tmp_path):
    rows = [
        (page_id, "u", "common" if page_id % 4 else str(page_id % 12))
        for page_id in range(3200)
    ]
    for name, input_rows in (("crowded", rows), ("empty", [])):
        pages.archive(
            make_pages_df(spark, input_rows), f"{tmp_path}/{name}", min_revisit_bytes=2
        )
        records = pages.records(archives.read(spark, f"{tmp_path}/{name}"))
        assert collect_sorted(
            records, *DIGEST_COLUMNS, "original_page_id"
        ) == expected_records(input_rows, 2)


def test_recovers_readable_records_from_third_party_and_corrupt_archives(
    spark, tmp_path
):
    http_record = record(
        b"HTTP/1.0 200 OK\nA: b\n\nbody\x00\xff",
        "http",
        "Content-Type: Application/HTTP; msgtype=response",
    )
    hex_record = record(
        b"x", "hex", f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'x').hexdigest()}"
    )
    bad_digest_record = record(b"y", "wrong", f"WARC-Payload-Digest: sha1:{sha1(b'x')}")
    files = {
        "plain.warc": http_record
        + b"junk\nWARC/1.0\r\nno length\r\n\r\n"
        + hex_record
        + record(b"cut short", "cut")[:-10],
        "solid.warc.gz": gzip.compress(bad_digest_record + record(b"", "empty")),
        "broken.warc.gz": gzip.compress(record(b"z", "before")) + b"not gzip at all",
        "empty.warc.gz": b"",
        "other.txt": http_record,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert collect_sorted(
        archives.read(spark, str(tmp_path)),
        "record_id",
        F.col("data").substr(1, 3),
        "fault",
    ) == [
        ("<before>", b"z", None),
        ("<cut>", b"cut", "truncated"),
        ("<empty>", b"", None),
        ("<hex>", b"x", None),
        ("<http>", b"bod", None),
        ("<wrong>", b"y", "digest"),
        *[(None, b"", "unreadable")] * 2,
    ]


def test_spark_filesystem_fallback_returns_same_chunks(
    spark, written, tmp_path, monkeypatch
):
    archive_dir = shutil.copytree(written, tmp_path / "100% copied")
    (archive_dir / "plain.warc").write_bytes(
        b"".join(record(b"line\n" * n, str(n)) for n in range(300))
    )
    expected = collect_sorted(archives.read(spark, str(archive_dir)).drop("archive"))
    monkeypatch.setattr(archives, "_arrow_reaches", lambda _: False)
    with session.setting(spark, "spark.sql.files.maxPartitionBytes", "50000"):
        assert (
            collect_sorted(archives.read(spark, str(archive_dir)).drop("archive"))
            == expected
        )


def test_streams_64_mib_record_with_peak_memory_under_2_mib():
    data, count = bytes(range(1, 129)) * 256, 2048
    header = f"WARC/1.1\r\nContent-Length: {len(data) * count}\r\n\r\n"
    chunks = (
        (header, b"", chunk_no, chunk_no == count - 1, data)
        for chunk_no in range(count)
    )
    tracemalloc.start()
    compressed = (block + b"\0" for block in streams.compress_chunks(chunks, level=1))
    (last_chunk,) = [
        chunk
        for chunk in streams.read_chunks(streams.ByteStream(compressed, True), 50_000)
        if chunk.is_last
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (last_chunk.payload_digest, last_chunk.fault) == (
        hashlib.sha1(data * count).hexdigest(),
        None,
    ) and peak_bytes < 2 << 20


@pytest.mark.parametrize("numbers", [[0, 2], [1, 2], [0, 1], [0, 0, 1, 2]])
def test_rejects_records_with_missing_or_duplicate_chunks(numbers):
    chunks = [
        ("WARC/1.1\r\nContent-Length: 3\r\n\r\n", b"", chunk_no, chunk_no == 2, b"x")
        for chunk_no in numbers
    ]
    with pytest.raises(ValueError, match="chunk"):
        list(streams.compress_chunks(chunks, level=1))


def test_query_round_trips_every_page(spark, sample):
    rows = [
        (row["page_id"], row["url"], row["html"]) for row in read_rows(sample, "pages")
    ]
    assert collect_sorted(
        queries.archived_pages(spark, sample), *DIGEST_COLUMNS, "refers_to"
    ) == expected_records(rows)


def test_reconstructs_payloads_for_responses_and_skewed_revisits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pages, "_TILE_SIDE", 4)
    texts = [
        *["<p>Copied 梦</p>" * 20] * 30,
        None,
        "",
        "<p>Twice</p>",
        "<p>Twice</p>",
        "<p>Once</p>",
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(texts)
    ]
    pages.archive(
        spark.createDataFrame(rows, "page_id long, url string, html string"),
        f"{tmp_path}/all",
    )
    chunks = archives.read(spark, f"{tmp_path}/all", chunk_bytes=16)

    def collect_payloads(chunks_df) -> dict[int, bytes]:
        payloads = {}
        for page_id, _, data in sorted(
            collect_sorted(pages.payloads(chunks_df), "page_id", "chunk_no", "data")
        ):
            payloads[page_id] = payloads.get(page_id, b"") + data
        return payloads

    expected = {page_id: (html or "").encode() for page_id, html in enumerate(texts)}
    assert collect_payloads(chunks) == expected
    without_original = chunks.filter(archives.field(pages.PAGE_ID_FIELD) != "29")
    assert collect_payloads(without_original) == {
        page_id: payload for page_id, payload in expected.items() if page_id > 29
    }
    assert collect_payloads(chunks.limit(0)) == {}
