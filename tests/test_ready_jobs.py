import pytest
from pyspark.sql import DataFrameWriter

from ledgerline.jobs import read_expected_sql, discover_jobs
from tests.support import assert_matches_sql, get_query_plan

JOBS = discover_jobs()


@pytest.fixture
def explained_writes(spark, monkeypatch):
    """Print the query plan of every intermediate DataFrame that a job writes or checkpoints."""

    def patch_with_explain(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            get_df(self).explain()
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_with_explain(type(spark.range(0)), "checkpoint", lambda df: df)
    for method_name in ("parquet", "csv"):
        patch_with_explain(DataFrameWriter, method_name, lambda writer: writer._df)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if read_expected_sql(job)]
)
def test_job_output_matches_expected_sql(
    spark, data_dir, capsys, explained_writes, name
):
    result = JOBS[name](spark, data_dir)
    plan = get_query_plan(result, capsys)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )
    assert_matches_sql(result, read_expected_sql(JOBS[name]), data_dir)


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in JOBS.values())
