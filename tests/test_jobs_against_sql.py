"""Check that each job with a reference SQL query matches its output on tables with edge-case rows."""

import importlib
import importlib.util

import pyarrow.parquet as pq
import pytest

from purser.cli import available_jobs
from purser.sources.schemas import TABLE_SCHEMAS
from tests.helpers import assert_same_rows, get_executed_plan, run_sql

JOBS = available_jobs()


def _get_job_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
        )
    return None


SQL_BY_JOB = {name: sql for name, job in JOBS.items() if (sql := _get_job_sql(job))}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, odd_tables, name):
    result_df = JOBS[name](spark, odd_tables)
    assert_same_rows(result_df.toArrow(), run_sql(odd_tables, SQL_BY_JOB[name]))
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "name",
    [
        "ticket_group_stats",
        "label_encoded_columns",
        "category_frequencies",
        "run_roc_auc",
        "nearest_passengers",
    ],
)
def test_large_table_methods_match_reference_sql(
    spark, odd_tables, large_table_methods, name
):
    assert_same_rows(
        JOBS[name](spark, odd_tables).toArrow(), run_sql(odd_tables, SQL_BY_JOB[name])
    )


@pytest.fixture(scope="module")
def empty_tables(small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_table(f"{small_tables}/{name}.parquet")[:0],
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "column_profile",
        "text_column_summary",
        "numeric_column_summary",
        "survival_by_age_band",
        "survival_by_fare_quartile",
        "age_histograms",
        "stratified_folds",
        "score_age_scatter",
        "label_encoded_columns",
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_tables, name):
    assert_same_rows(
        JOBS[name](spark, empty_tables).toArrow(),
        run_sql(empty_tables, SQL_BY_JOB[name]),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables):
    title_plan = get_executed_plan(JOBS["survival_rate_by_title"](spark, small_tables))
    assert "ReadSchema: struct<survived:int,full_name:string>" in title_plan
    assert "In(run_name" in spark._jvm.PythonSQLUtils.explainString(
        JOBS["aligned_runs"](spark, small_tables)._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize(
    "name", ["ordinal_features", "wide_features", "stratified_folds"]
)
def test_fitted_stages_transform_without_shuffle(spark, small_tables, name):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        JOBS[name](spark, small_tables)
    )
