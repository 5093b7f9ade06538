"""Test streaming jobs with out-of-order, partly duplicated input and a restart between batches."""

from concurrent.futures import ThreadPoolExecutor
from queue import Queue

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from purser.streaming import jobs, jobs_sql, runner
from tests.helpers import assert_same_rows, run_sql

STREAMING_CASES = [
    (jobs.stream_manifest_load, "manifest_lines", jobs_sql.STREAM_MANIFEST_LOAD_SQL),
    (
        jobs.stream_update_scoring,
        "passenger_updates",
        jobs_sql.STREAM_UPDATE_SCORING_SQL,
    ),
    (jobs.stream_run_accuracy, "run_scores", jobs_sql.STREAM_RUN_ACCURACY_SQL),
]


@pytest.fixture
def far_from_utc(spark):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    yield
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


def stop_after_storing(stream, store, folder, every):
    """Fail the query after a micro-batch is written but before it is committed, forcing a replay on restart."""

    def write_and_fail(batch_df, batch_id):
        store(batch_df, batch_id)
        raise InterruptedError("stopped on purpose")

    runner.run_stream(stream, write_and_fail, folder, every)


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    STREAMING_CASES,
    ids=[source for _, source, _ in STREAMING_CASES],
)
def test_output_is_unaffected_by_reordering_duplicates_and_restarts(
    spark, odd_tables, tmp_path, monkeypatch, far_from_utc, job, source, sql
):
    source_dir = tmp_path / "in" / f"{source}.parquet"
    output_dir = str(tmp_path / "out")
    source_dir.mkdir(parents=True)
    for static_file in ("train_passengers.parquet", "network_weights.parquet"):
        pq.write_table(
            pq.read_table(f"{odd_tables}/{static_file}"),
            source_dir.parent / static_file,
        )
    records = pq.read_table(f"{odd_tables}/{source}.parquet")
    records = records.take(np.random.default_rng(5).permutation(len(records)))

    pq.write_table(records[: len(records) // 2], source_dir / "first.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(jobs, "run_stream", stop_after_storing)
        job(spark, str(source_dir.parent), output_dir)
    pq.write_table(records[len(records) // 4 :], source_dir / "second.parquet")

    assert_same_rows(
        job(spark, str(source_dir.parent), output_dir).toArrow(),
        run_sql(odd_tables, sql),
    )
    state_dir = tmp_path / "out" / "stream_state" / "state"
    assert not state_dir.exists() or any(
        state_dir.rglob("*.sst")
    ), "state must be kept in RocksDB"


def test_deduplicates_within_batches_before_shuffle(spark):
    duplicates_df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id < 5, id, NULL) AS id"
    )
    assert runner.deduplicate_within_batches(duplicates_df).count() == 5 + 3


def test_stream_with_trigger_interval_runs_until_stopped(spark, small_tables, tmp_path):
    source_dir = tmp_path / "run_scores.parquet"
    batch_sizes = Queue()
    source_dir.mkdir()
    stream_df = runner.read_stream(spark, str(tmp_path), "run_scores")
    with ThreadPoolExecutor() as pool:
        pool.submit(
            runner.run_stream,
            stream_df,
            lambda df, _: batch_sizes.put(df.count()),
            str(tmp_path),
            "1 second",
        )
        try:
            for size in (3, 5):
                pq.write_table(
                    pq.read_table(f"{small_tables}/run_scores.parquet")[:size],
                    tmp_path / "draft",
                )
                (tmp_path / "draft").rename(source_dir / f"{size}.parquet")
                assert batch_sizes.get(timeout=120) == size
        finally:
            for query in spark.streams.active:
                query.stop()


def test_streams_from_single_file(spark, small_tables):
    result_df = jobs.stream_update_scoring(spark, small_tables)
    assert_same_rows(
        result_df.toArrow(), run_sql(small_tables, jobs_sql.STREAM_UPDATE_SCORING_SQL)
    )
