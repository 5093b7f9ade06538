"""Read and write web pages as ``.warc.zst`` archives.

Each record is a separate Zstandard frame, so it can be decompressed independently. Small frames compress
poorly; to compensate, a dictionary is trained on a sample of the records and stored at the start of every
file. Tasks stream the files through PyArrow, so the folder must be on a file system accessible to both Spark
and PyArrow, such as a shared mount, HDFS or S3.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purser.functions.columns import as_column
from purser.llm.rows import (
    bounded_sample,
    id_as_long,
    build_lookup_table,
    text_or_empty,
)
from purser.llm.texts import CHUNK_BYTES, iter_chunk_slices
from purser.llm.warc_format import (
    build_dictionary_frame,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from purser.operators.joins import lookup_join
from purser.runtime import ship_package, stash
from purser.sources import files

SUFFIX = ".warc.zst"
# Limits for dictionary training: the maximum total payload size, and the minimum sample count the trainer needs.
SAMPLE_BYTES = 32 << 20
_MIN_SAMPLES = 32

_DRAFTS = "_drafts"
_FILES = "name string, n_records long, n_bytes long"
_PAGES = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Append ``original``, the ID and URL of the first page with the same payload; null for that page itself."""
    digest = F.when(
        F.length("payload") >= min_revisit_bytes, F.unhex(F.sha2("payload", 256))
    )
    sort_key = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url")
    hashed = pages.withColumn("digest", digest)
    originals = hashed.groupBy("digest").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    joined = lookup_join(
        hashed, build_lookup_table(originals.where("size > 1").drop("size")), ["digest"]
    )
    return joined.select(
        *pages.columns,
        F.when(F.col("first") != sort_key, F.col("first")).alias("original"),
    )


def _sample_pages(pages: DataFrame, max_samples: int) -> list[dict]:
    """Sample whole pages in random order, up to ``SAMPLE_BYTES`` in total. Only selected payloads are collected."""
    keyed = pages.withColumn("key", F.xxhash64("page_id", "url", "payload"))
    sizes = bounded_sample(
        keyed.select("key", F.length("payload")), F.col("key"), max_samples
    )
    selected_keys, remaining_bytes = [], SAMPLE_BYTES
    for key, size in dict(sizes.collect()).items():
        if size <= remaining_bytes:
            selected_keys.append(key)
            remaining_bytes -= size
    keys_df = pages.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected_keys, pa.int64())})
    )
    sample = keyed.join(F.broadcast(keys_df), "key").dropDuplicates(["key"]).toArrow()
    return sample.sort_by("key").drop_columns("key").to_pylist()


def _train_dictionary(
    pages: DataFrame, date: str, n_bytes: int, max_samples: int
) -> bytes:
    records = [
        build_page_record(**page, original=None, date=date)
        for page in _sample_pages(pages, max_samples)
    ]
    records += [
        build_page_record(page_id, None, b"", None, date)
        for page_id in range(_MIN_SAMPLES - len(records))
    ]
    return zstandard.train_dictionary(n_bytes, records, k=512, d=8).as_bytes()


def _write_staged_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    date: str,
    level: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to uniquely named staging files and yield each file's metadata."""
    fs, path = files.resolve_arrow_path(files.join(folder, _DRAFTS))
    compress = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    ).compress
    pages = (
        page
        for batch in batches
        for chunk in iter_chunk_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    for first_page in pages:
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{SUFFIX}"
        fs.create_dir(path)
        with fs.open_output_stream(
            files.join(path, name), compression=None, buffer_size=CHUNK_BYTES
        ) as file:
            n_records, n_bytes = 0, file.write(
                build_dictionary_frame(dictionary)
                + compress(build_warcinfo_record(name, date))
            )
            for page in chain([first_page], pages):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(
                    compress(build_page_record(**page, date=date))
                )
                if n_bytes >= file_bytes:
                    break
        yield pa.record_batch(
            {"name": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _commit_staged_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Move the listed staging files into the output folder. This operation is idempotent."""
    fs, path = files.resolve_arrow_path(folder)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if not fs.get_file_info(files.join(path, name)).is_file:
                fs.move(files.join(path, _DRAFTS, name), files.join(path, name))
        yield batch


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    dictionary_bytes: int = 110 << 10,
    dictionary_samples: int = 2000,
    level: int = 3,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per row to a folder with no archives; return ``name``, ``n_records``, ``n_bytes`` per file.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first page by ID (nulls last), then URL, becomes a response record and the rest become
    revisit records. Rows with the same ID, URL and payload produce identical records. URLs are percent-encoded
    as needed and default to ``about:blank``. Empty input produces no archive files.

    Tasks write staging files, and only those from task attempts that Spark accepted are committed, so losing an
    executor causes no missing or duplicate records. A ``_SUCCESS`` file marks the archive as complete.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder, f"*{SUFFIX}") or files.exists(
        spark, files.join(folder, "_SUCCESS")
    ):
        raise FileExistsError(f"{folder} already holds an archive")
    ship_package(spark)
    folder = files.qualify_path(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        id_as_long(id_column).alias("page_id"),
        as_column(url_column).cast("string").alias("url"),
        text_or_empty(html_column).cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary(pages, date, dictionary_bytes, dictionary_samples)
    write = partial(
        _write_staged_files,
        folder=folder,
        dictionary=dictionary,
        date=date,
        level=level,
        file_bytes=file_bytes,
    )
    staged_files = stash(
        _mark_duplicate_payloads(pages, min_revisit_bytes).mapInArrow(write, _FILES)
    )
    committed_files = stash(
        staged_files.mapInArrow(partial(_commit_staged_files, folder=folder), _FILES)
    )
    files.write_bytes(spark, files.join(folder, "_SUCCESS"), b"")
    return committed_files


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, path = files.resolve_arrow_path(folder)
    for file_uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with fs.open_input_file(
            files.join(path, unquote(posixpath.basename(file_uri)))
        ) as file:
            pages, n_bytes = [], 0
            for page in read_pages(file):
                pages.append(page)
                n_bytes += len(page["payload"] or b"") + len(page["record_id"])
                if n_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(pages, schema)


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Read a folder's archives as one row per response or revisit record. Files are streamed, so can be any size.

    ``payload_bytes`` and ``payload_digest`` describe the full payload: they are computed for responses and read
    from the headers for revisits, whose ``payload`` is null. ``refers_to`` is the ID of a revisit's original page.
    With ``payloads=False``, the content is still read and validated but is not returned to Spark.
    """
    ship_package(spark)
    schema = pa.schema(
        [field for field in _PAGES if payloads or field.name != "payload"]
    )
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
        .select("path")
    )
    read = partial(_read_files, folder=files.qualify_path(spark, folder), schema=schema)
    return archives.mapInArrow(read, from_arrow_schema(schema))
