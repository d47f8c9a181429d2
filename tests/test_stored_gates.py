import json
from pathlib import Path

import pytest

from ledgerline.runs import JOBS_TABLE
from ledgerline.sources.systems import ParquetFolder
from ledgerline.validation import stored_gates
from tests.support import rows

SCHEMA = "job_id int, job_command string, hold_flag string, job_argument string, system_parameter string"


def gate(query, comparison="equal", threshold="4"):
    return f"query_condition:{query};matching_operator:{comparison};threshold_value:{threshold}"


def test_valid_gates_are_evaluated_and_invalid_gates_fail_in_isolation(
    spark, warehouse, table, folder_of
):
    valid_gates = {
        gate("select count(1) from t"): (4, True),
        gate("select max(id) from t where '{a:b}' <> ''", "GREATER", "3"): (3, False),
        gate(
            "with u as (select * from t) select count(*) from u, t where u.id = t.id",
            "less",
            "-1",
        ): (4, False),
        gate("select 0") + ";query_condition:select 4 -- {": (4, True),
    }
    invalid_gates = [
        *(
            None,
            "",
            gate("select 4", "about"),
            gate("select 4", threshold="4.0"),
            gate("select 4", " equal"),
        ),
        *(
            gate("select id from t"),
            gate("select avg(id) from t"),
            gate("select max(id) from t where id < 0"),
        ),
        *(
            gate("select 4, 4"),
            gate("select count(1) from nowhere"),
            gate("create temporary view v as select 4"),
        ),
    ]
    jobs = [
        (job_id, "data_profile", "0", argument, '{"n": 1.50}')
        for job_id, argument in enumerate([*valid_gates, *invalid_gates])
    ]
    jobs += [
        (98, "data_profile", "1", gate("select 4"), None),
        (99, "data_mover", "0", gate("select 4"), None),
    ]
    jobs[1] = (*jobs[1][:4], None)
    with warehouse.transaction() as txn:
        txn.replace(JOBS_TABLE, table(SCHEMA, *jobs))

    results = rows(
        stored_gates.run_stored_gates(
            warehouse, ParquetFolder(spark, folder_of(t=spark.range(4)))
        )
    )
    assert [(row[1], row[2], row[5]) for row in results[:4]] == [
        ("DONE", *expected) for expected in valid_gates.values()
    ]
    assert [row[1:] for row in results[4:]] == [("FAIL", None, None, None, None)] * len(
        invalid_gates
    )
    updated_jobs = rows(warehouse.read(JOBS_TABLE))
    assert updated_jobs[0][-1] == '{"n":1.50,"indicator":true}' and json.loads(
        updated_jobs[1][-1]
    ) == {"indicator": False}
    assert updated_jobs[4:] == jobs[4:] and not spark.catalog.tableExists("v")


def test_duplicate_queries_on_same_table_run_once(
    spark, warehouse, table, folder_of, monkeypatch
):
    executed_queries = []
    run_query = stored_gates._whole_number
    monkeypatch.setattr(
        stored_gates,
        "_whole_number",
        lambda *args: executed_queries.append(args[1]) or run_query(*args),
    )
    monkeypatch.setattr(stored_gates, "QUERIES_PER_WAVE", 21)
    queries = [f"select count(1) from name_{i} where id > {i % 2}" for i in range(20)]
    queries.append(
        "select count(1) from public.name as n where extract(day from date'2024-01-01' + int(n.id)) > 1"
    )
    jobs = [
        (job_id, "data_profile", "0", gate(query), "")
        for job_id, query in enumerate(queries)
    ]
    with warehouse.transaction() as txn:
        txn.replace(JOBS_TABLE, table(SCHEMA, *jobs))
    system = ParquetFolder(spark, folder_of(t=spark.range(4)))
    results_df = stored_gates.run_stored_gates(warehouse, system, lambda _: "t")
    assert (rows(results_df, "job_id", "observed"), len(executed_queries)) == (
        [(job_id, 3 - job_id % 2) for job_id in range(21)],
        4,
    )


@pytest.fixture
def observe(spark, warehouse, table):
    def run_gate_queries(folder, *queries):
        with warehouse.transaction() as txn:
            txn.replace(
                JOBS_TABLE,
                table(
                    SCHEMA,
                    *(
                        (job_id, "data_profile", "0", gate(query), "")
                        for job_id, query in enumerate(queries)
                    ),
                ),
            )
        return [
            row[2]
            for row in rows(
                stored_gates.run_stored_gates(warehouse, ParquetFolder(spark, folder))
            )
        ]

    return run_gate_queries


def test_gate_accepts_integral_decimals_and_returns_null_on_query_error(
    spark, observe, folder_of
):
    expressions = (
        "floor(sum(id * 1.25))",
        "sum(id * 1.25)",
        "sum(id) * 1e30bd",
        "max(1 div id)",
        "(select id from t)",
    )
    assert observe(
        folder_of(t=spark.range(4)), *(f"select {expr} from t" for expr in expressions)
    ) == [7, *[None] * 4]


def test_gate_rejects_code_execution_and_direct_file_access(spark, observe, folder_of):
    folder = folder_of(t=spark.range(4))
    arguments = "('java.lang.System', 'getProperty', 'java.version')"
    reflection_calls = (
        "reflect",
        "TRY_REFLECT ",
        "`java_method`",
        "reflect/**/",
        "identifier('ref' || 'lect')",
    )
    unsafe_queries = [f"select length({call}{arguments})" for call in reflection_calls]
    unsafe_queries += [
        f"select count(1) from parquet.`{folder}/t.parquet`",
        "select transform(4) using 'cat' as (n int)",
    ]
    assert observe(
        folder, *unsafe_queries, "select count(1) from t join t u using (id)"
    ) == [*[None] * len(unsafe_queries), 4]
    assert spark.conf.get("spark.sql.runSQLOnFiles") == "true"


def test_gate_propagates_file_read_errors(spark, observe, folder_of):
    folder = folder_of(t=spark.range(1000, numPartitions=1))
    (path,) = Path(folder).glob("t.parquet/*.parquet")
    # Deliberately corrupt the data while leaving the Parquet footer intact.
    Path(path.parent, "damaged.parquet").write_bytes(
        b"PAR1" + b"\xff" * 60 + path.read_bytes()[64:]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        observe(folder, "select sum(id) from t")
