import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from purser.llm import warc
from purser.llm.warc import read_warc, write_warc
from purser.llm.warc_format import build_page_record, read_pages
from tests.helpers import frame
from tests.llm.corpus import generate_text

TEMPLATE = (
    f"<html><head><title>{generate_text(0, 80)}</title></head><body>%s</body></html>"
)
PAGES = [
    (page_id, f"http://example.com/{page_id}", TEMPLATE % generate_text(page_id, 40))
    for page_id in range(10, 90)
]
PAGES += [
    (page_id, "http://example.com/same", "<p>a third of all pages</p>")
    for page_id in range(100, 140)
]
PAGES += [
    (1, None, None),
    (2, "http://example.com/a b\r\nWARC-Type: é", ""),
    (3, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0\N{ROCKET}"),
    (4, "http://example.com/long", generate_text(4, 300_000)),
    (None, "http://example.com/anonymous", PAGES[0][2]),
    PAGES[1],
]


def make_pages_df(spark, rows):
    pages_df = frame(spark, "page_id long, url string, html string", rows).repartition(
        2
    )
    return pages_df.withColumns(
        {"payload": F.lit(1), "digest": F.lit(2), "original": F.lit(3)}
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    return (
        archive_dir,
        write_warc(
            make_pages_df(spark, PAGES),
            str(archive_dir),
            dictionary_bytes=4096,
            file_bytes=12_000,
        ).collect(),
    )


def test_all_pages_round_trip(spark, archive):
    archive_dir, written_files = archive
    # Simulate a truncated file left by a failed task; the reader must ignore it.
    (archive_dir / "_drafts" / "lost.warc.zst").write_bytes(b"cut off")
    records = read_warc(spark, str(archive_dir)).collect()
    payloads = {row[0]: (row[2] or "").encode() for row in PAGES}
    assert Counter(record.page_id for record in records) == Counter(
        row[0] for row in PAGES
    )
    assert (
        sum(file.n_records for file in written_files) == len(PAGES)
        and len(written_files) > 2
    )
    by_record_id = {record.record_id: record for record in records}
    for record in records:
        payload = payloads[record.page_id]
        original_id = min(
            page_id
            for page_id, other in payloads.items()
            if other == payload and page_id is not None
        )
        expected = (
            ("response", None)
            if original_id == record.page_id
            else ("revisit", original_id)
        )
        assert (record.record_type, record.refers_to) == expected
        assert (
            by_record_id[record.refers_to_record or record.record_id].payload == payload
        )
        assert record.payload_bytes == len(payload)
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
    urls = {record.page_id: record.url for record in records}
    assert [urls[1], urls[2]] == [
        "about:blank",
        "http://example.com/a%20b%0D%0AWARC-Type:%20%C3%A9",
    ]


def test_file_has_dictionary_frame_followed_by_one_frame_per_record(archive):
    archive_dir, written_files = archive
    name, n_records, n_bytes = max(
        written_files, key=lambda file: file.n_records / file.n_bytes
    )
    content = (archive_dir / name).read_bytes()
    magic, size = struct.unpack("<II", content[:8])
    assert (magic, content[8:12], len(content)) == (
        0x184D2A5D,
        bytes.fromhex("37a430ec"),
        n_bytes,
    )
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + size])
    )
    records, remaining = [], content[8 + size :]
    while remaining:
        reader = decompressor.decompressobj()
        records.append(reader.decompress(remaining))
        remaining = reader.unused_data
    assert len(records) == 1 + n_records and b"WARC-Type: warcinfo" in records[0]
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert n_bytes - size < 0.6 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_compression_dictionary_includes_footer_of_long_pages(spark, tmp_path):
    footer = f"<footer>{hashlib.sha512(b'footer').hexdigest()}</footer>"
    rows = [
        (page_id, None, f"<p>{page_id}</p>{'<br>' * 5000}{footer}")
        for page_id in range(60)
    ]
    name = (
        write_warc(make_pages_df(spark, rows), str(tmp_path), dictionary_bytes=16_384)
        .first()
        .name
    )
    content = (tmp_path / name).read_bytes()
    _, size = struct.unpack("<II", content[:8])
    assert footer.encode() in content[8 : 8 + size]


def test_sampled_pages_fit_byte_budget_without_truncation(spark, monkeypatch):
    monkeypatch.setattr(warc, "SAMPLE_BYTES", 100_000)
    pages_df = spark.range(20).selectExpr(
        "id page_id", "'' url", "binary(repeat('x', if(id < 9, 200000, 30000))) payload"
    )
    assert [
        len(page["payload"])
        for page in warc._sample_pages(pages_df.union(pages_df), 2000)
    ] == [30_000] * 3


def test_truncated_record_raises_error():
    record = build_page_record(1, None, b"payload", None, "2020-01-01T00:00:00Z")
    assert [
        page["payload"] for page in read_pages(io.BytesIO(zstandard.compress(record)))
    ] == [b"payload"]
    with pytest.raises(ValueError, match="incomplete"):
        list(read_pages(io.BytesIO(zstandard.compress(record[:-6]))))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, tmp_path, large_table_methods
):
    rows = [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")]
    write_warc(make_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=3)
    revisit_targets = dict(
        read_warc(spark, str(tmp_path)).select("page_id", "refers_to").collect()
    )
    assert revisit_targets == {1: None, 2: None, 3: None, 4: 3}


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        write_warc(make_pages_df(spark, []), str(tmp_path)).collect()
        == read_warc(spark, str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, PAGES[:1]), str(tmp_path))
