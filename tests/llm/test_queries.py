"""Test the queries on sample tables and empty tables."""

from functools import partial

import pytest

from tests.llm.samples import write_tables
from tests.support import compare_with_sql, plan_of, get_reference_sql
from tidystay.cli import main
from tidystay.concurrency import run_concurrently
from tidystay.llm import queries
from tidystay.llm.corpus import read_table


def test_results_match_reference_sql(spark, medium_data):
    jobs_with_sql = [job for job in queries.JOBS if get_reference_sql(job)]
    assert len(jobs_with_sql) == 4
    run_concurrently(
        spark,
        [partial(compare_with_sql, spark, job, medium_data) for job in jobs_with_sql],
    )


def test_empty_tables_return_no_rows(spark, small_data, tmp_path):
    table_names = ("documents", "benchmark", "labels", "embeddings")
    data_dir = write_tables(
        tmp_path,
        **{name: read_table(spark, small_data, name).limit(0) for name in table_names}
    )
    results = run_concurrently(
        spark, [lambda job=job: job(spark, data_dir).collect() for job in queries.JOBS]
    )
    assert results == [[]] * len(queries.JOBS)


@pytest.mark.parametrize(
    "job",
    [
        queries.document_languages,
        queries.document_token_counts,
        queries.document_quality,
    ],
)
def test_plan_evaluates_python_udf_once(spark, small_data, job):
    assert plan_of(job(spark, small_data)).count("ArrowEvalPython") == 1


def test_cli_runs_queries(spark, small_data, out):
    args = [
        "document_token_counts",
        "--data-dir",
        small_data,
        "--limit",
        "0",
        "--save",
        out,
        "--show",
        "0",
    ]
    assert main(args, {job.__name__: job for job in queries.JOBS}) == 0
    assert (
        spark.read.parquet(out).filter("over_limit").count()
        == read_table(spark, small_data, "documents").count()
    )
