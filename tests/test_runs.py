import pytest
from pyspark.sql import functions as F

from ledgerline.plans.replication_jobs import replication_jobs
from ledgerline.runs import (
    ARCHIVE_TABLE,
    JOBS_TABLE,
    LOCKS_TABLE,
    RUN_ID_COLUMN,
    RUNS_TABLE,
    definitions,
    lifecycle,
    monitor,
)
from ledgerline.runs.work_queue import WorkQueue
from tests.support import SimulatedCrash, day, rows, crash_before_commit, values

JOB = {
    "job_id": 1,
    "region_code": "na",
    "job_name": "load",
    "schedule_id": "0",
    "priority_value": "5",
    "hold_flag": "0",
    "job_argument": "etl_mode:incr",
    "system_parameter": '{"highwatermark": "1"}',
}
STRING_COLUMNS = (
    "start_time",
    "end_time",
    "job_comment",
    "affected_row_count",
    "time_created",
    "time_updated",
)
RUN = {
    RUN_ID_COLUMN: 1,
    **JOB,
    "status": "NEW",
    "try_num": 0,
    "ignore_flag": "0",
    **dict.fromkeys(STRING_COLUMNS, ""),
}
REPORTS_SCHEMA = (
    f"result_id int, {RUN_ID_COLUMN} int, try_num int, outcome string, row_count bigint, system_parameter string, "
    "reported_at string"
)


@pytest.fixture
def filled(warehouse, table):
    """Return a function that seeds the warehouse with jobs and runs, given as overrides of JOB and RUN."""

    def seed_warehouse(jobs=({},), runs=()):
        with warehouse.transaction() as txn:
            for table_name, defaults, id_column, overrides in (
                (JOBS_TABLE, JOB, "job_id", jobs),
                (RUNS_TABLE, RUN, RUN_ID_COLUMN, runs),
            ):
                schema = ", ".join(
                    f"{column} {'string' if isinstance(value, str) else 'int'}"
                    for column, value in defaults.items()
                )
                records = [
                    tuple((defaults | {id_column: row_id} | override).values())
                    for row_id, override in enumerate(overrides, 1)
                ]
                txn.replace(table_name, table(schema, *records))
        return warehouse

    return seed_warehouse


def test_repeated_dispatch_creates_one_run_per_due_job(filled, monkeypatch):
    jobs = [{}, {}, {"schedule_id": "100"}, {"schedule_id": None}, {"hold_flag": " 0"}]
    statuses = [
        (1, "FAIL"),
        (1, "DONE"),
        (2, "DONE"),
        (2, None),
        (3, "DONE"),
        (None, "DONE"),
        (77, "DONE"),
    ]
    warehouse = filled(
        jobs, [{"job_id": job_id, "status": status} for job_id, status in statuses]
    )
    crash_before_commit(monkeypatch)
    with pytest.raises(SimulatedCrash):
        lifecycle.dispatch(warehouse, day(1))
    dispatched_df = lifecycle.dispatch(warehouse, day(1))
    assert rows(
        dispatched_df, "job_id", RUN_ID_COLUMN, "reason", "last_instance_id"
    ) == [(1, 8, "recurring", 2), (4, 9, "never_run", None)]
    assert (
        lifecycle.dispatch(warehouse, day(1)).count(),
        warehouse.read(RUNS_TABLE).count(),
    ) == (0, 9)


def test_runs_are_claimed_once_in_priority_order(filled):
    ready_runs = [
        {"priority_value": "20"},
        {"priority_value": "high", "try_num": None},
        {"priority_value": " 5"},
        {"region_code": "eu"},
    ]
    warehouse = filled(
        [{}, {"hold_flag": "1"}],
        [*ready_runs, {"job_id": 2}, {"job_id": 3}, {"ignore_flag": None}],
    )
    claimed_df = lifecycle.claim(warehouse, "worker", day(1))
    assert rows(claimed_df, RUN_ID_COLUMN, "queue_position", "try_num") == [
        (1, 2, 1),
        (2, 3, 1),
        (3, 1, 1),
        (4, 1, 1),
    ]
    assert lifecycle.claim(warehouse, "other", day(1)).count() == 0
    assert rows(warehouse.read(LOCKS_TABLE)) == [
        (run_id, "worker") for run_id in range(1, 5)
    ]
    assert values(warehouse.read(RUNS_TABLE), "status") == ["NEW"] * 3 + ["RUN"] * 4


def test_third_failure_retries_as_full_load_for_small_tables_only(filled):
    attempts = [
        (2, "etl_mode:incr"),
        (3, "etl_mode:incr"),
        (3, "table_size:large"),
        (3, None),
        (4, "x"),
        (None, "x"),
    ]
    warehouse = filled(
        runs=[
            *(
                {"status": "FAIL", "try_num": try_num, "job_argument": argument}
                for try_num, argument in attempts
            ),
            {"status": "fail"},
        ]
    )
    actions = [
        action
        for _, action in rows(
            lifecycle.retry_failed(warehouse), RUN_ID_COLUMN, "action"
        )
    ]
    assert actions == [
        "retry",
        "retry_full",
        "give_up",
        "give_up",
        "give_up",
        "give_up",
    ]
    updated_runs = rows(
        warehouse.read(RUNS_TABLE),
        RUN_ID_COLUMN,
        "status",
        "job_argument",
        "system_parameter",
    )
    assert updated_runs[1] == (2, "NEW", "etl_mode:full", '{"datafile_loc": ""}')
    assert [row[1] for row in updated_runs] == [
        "NEW",
        "NEW",
        "FAIL",
        "FAIL",
        "FAIL",
        "FAIL",
        "fail",
    ]
    version = warehouse.snapshot().version
    lifecycle.retry_failed(warehouse)
    assert warehouse.snapshot().version == version


def test_run_lifecycle_from_dispatch_to_archive(filled, table, monkeypatch):
    warehouse = filled([{"schedule_id": "100"}])
    lifecycle.dispatch(warehouse, day(1))
    for attempt, status in enumerate(("FAIL", "DONE"), 1):
        lifecycle.claim(warehouse, "worker", day(1))
        report = (attempt, 1, attempt, status, 7, '{"highwatermark": "9"}', str(day(2)))
        lifecycle.finish(warehouse, table(REPORTS_SCHEMA, report))
        lifecycle.retry_failed(warehouse)
        assert warehouse.read(LOCKS_TABLE).count() == (status == "DONE")
    assert values(
        definitions.with_high_watermark(definitions.update_job_watermarks(warehouse)),
        "high_water_mark",
    ) == ["9"]
    assert values(
        monitor.report(warehouse.read(RUNS_TABLE), "run_time_na"), "duration_s"
    ) == [86_400]

    crash_before_commit(monkeypatch)
    with pytest.raises(SimulatedCrash):
        lifecycle.archive_completed_runs(warehouse)
    assert rows(
        lifecycle.get_runs_with_lock_status(warehouse),
        "try_num",
        "stored_in",
        "has_lock",
    ) == [(2, "live", True)]
    for _ in range(2):
        lifecycle.archive_completed_runs(warehouse)
    assert rows(
        lifecycle.get_runs_with_lock_status(warehouse), "stored_in", "has_lock"
    ) == [("archive", False)]
    assert warehouse.read(ARCHIVE_TABLE).columns == list(RUN)
    assert lifecycle.dispatch(warehouse, day(3)).count() == 0


@pytest.mark.parametrize("batch_size", [10, 3])
def test_finish_applies_first_valid_report_for_current_attempt(
    filled, table, batch_size
):
    warehouse = filled(
        runs=[
            *[{"status": "RUN", "try_num": 2, "system_parameter": "old"}] * 4,
            {"try_num": 2},
        ]
    )
    reports = [
        *(
            (1, 1, "DONE", 5, "earlier try"),
            (1, 2, "done", 5, "misspelt"),
            (1, 2, "FAIL", 5, "failed"),
        ),
        *(
            (1, 2, "DONE", 5, "too late"),
            (3, 2, "DONE", 5, "first"),
            (2, 2, "DONE", 6, "second"),
        ),
        *(
            (4, 2, "DONE", None, None),
            (5, 2, "DONE", 5, "not running"),
            (9, 2, "DONE", 5, "unknown"),
        ),
    ]
    report_rows = [
        (result_id, *report, "then") for result_id, report in enumerate(reports)
    ]
    for start in (*range(0, len(report_rows), batch_size), 0):
        lifecycle.finish(
            warehouse, table(REPORTS_SCHEMA, *report_rows[start : start + batch_size])
        )
    assert rows(
        warehouse.read(RUNS_TABLE),
        RUN_ID_COLUMN,
        "status",
        "end_time",
        "affected_row_count",
        "system_parameter",
    ) == [
        (1, "FAIL", "", "", "old"),
        (2, "DONE", "then", "6", "second"),
        (3, "DONE", "then", "5", "first"),
        (4, "DONE", "then", "0", "old"),
        (5, "NEW", "", "", JOB["system_parameter"]),
    ]
    assert rows(warehouse.read(JOBS_TABLE)) == [
        tuple((JOB | {"system_parameter": "second"}).values())
    ]


def test_generated_job_reruns_from_reported_watermark(filled, table, monkeypatch):
    warehouse = filled([{"job_name": "replicate_known", "hold_flag": "1"}])
    id_types = [("zones", "bigint"), ("known", "bigint"), ("odd", "money")]
    catalog_df = table(
        "system_name string, tbl_name string, col_name string, ordinal_position int, data_type string",
        *(
            ("source", table_name, "id", 1, data_type)
            for table_name, data_type in id_types
        ),
    )
    generated_df = replication_jobs(catalog_df, "source", "warehouse")
    added_per_call = [
        rows(
            definitions.register_replication_jobs(warehouse, generated_df),
            "job_id",
            "tbl_name",
        )
        for _ in range(2)
    ]
    assert added_per_call == [[(2, "zones")], []]
    expected_skipped = [
        ("known", "has_a_job"),
        ("odd", "unmapped_types"),
        ("zones", "has_a_job"),
    ]
    assert rows(warehouse.read(definitions.SKIPPED_TABLES)) == expected_skipped

    lifecycle.run_scheduler_cycle(warehouse, table(REPORTS_SCHEMA), "worker", day(1))
    reports_df = table(
        REPORTS_SCHEMA, (1, 1, 1, "DONE", 5, '{"highwatermark": "9"}', "then")
    )
    crash_before_commit(monkeypatch)
    with pytest.raises(SimulatedCrash):
        lifecycle.run_scheduler_cycle(warehouse, reports_df, "worker", day(2))
    lifecycle.run_scheduler_cycle(warehouse, reports_df, "worker", day(2))
    runs_df = definitions.with_high_watermark(
        lifecycle.get_runs_with_lock_status(warehouse)
    )
    assert rows(
        runs_df,
        RUN_ID_COLUMN,
        "status",
        "try_num",
        "stored_in",
        "has_lock",
        "high_water_mark",
    ) == [(1, "DONE", 1, "archive", False, "9"), (2, "RUN", 1, "live", True, "9")]


def test_failed_runs_are_labelled_by_region(filled):
    overrides = [
        {},
        {"region_code": "eu"},
        {"job_name": None},
        {"region_code": "NA"},
        {"status": "FAIL "},
    ]
    runs_df = filled(
        runs=[{"status": "FAIL"} | override for override in overrides]
    ).read(RUNS_TABLE)
    expected_labels = [
        (1, "Failed NA jobs: load"),
        (2, "Failed EU jobs: load"),
        (3, None),
    ]
    assert (
        rows(monitor.report(runs_df, "job_failure"), RUN_ID_COLUMN, "job_label")
        == expected_labels
    )


def test_add_jobs_assigns_new_ids_and_skips_existing_jobs(filled, table):
    warehouse = filled()
    generated_df = table(
        "job_name string, job_argument string", ("load", ""), ("new", "key_col:id")
    )
    added_per_call = [
        definitions.add_jobs(
            warehouse, generated_df, {"region_code": "eu", "job_argument": ""}
        )
        for _ in range(2)
    ]
    assert [
        rows(jobs_df, "job_id", "region_code", "job_argument")
        for jobs_df in added_per_call
    ] == [[(2, "eu", "key_col:id")], []]


def test_maintenance_hold_preserves_existing_holds_and_other_regions(filled):
    warehouse = filled(
        [{}, {"hold_flag": "1"}, {"hold_flag": None}, {"region_code": "eu"}]
    )
    original_jobs = rows(warehouse.read(JOBS_TABLE))
    definitions.hold(warehouse, "na")
    assert rows(warehouse.read(JOBS_TABLE), "job_id", "hold_flag") == [
        (1, "1000"),
        (2, "1"),
        (3, None),
        (4, "0"),
    ]
    definitions.release(warehouse)
    assert rows(warehouse.read(JOBS_TABLE)) == original_jobs


def test_default_arguments_are_added_only_for_missing_keys(filled):
    cases = {
        None: "a:1;b:2",
        "": "a:1;b:2",
        "b:;": "b:;;a:1",
        "a;x:b:1; b:3": "a;x:b:1; b:3;a:1;b:2",
        "b:9;a:9": "b:9;a:9",
    }
    warehouse = filled([{"job_argument": argument} for argument in cases])
    definitions.add_default_arguments(warehouse, {"a": "1", "b": "2"})
    assert [
        argument
        for _, argument in rows(warehouse.read(JOBS_TABLE), "job_id", "job_argument")
    ] == list(cases.values())
    assert (
        values(
            definitions.add_default_arguments(warehouse, {"a": "1", "b": "2"}),
            "added_keys",
        )
        == [[]] * 5
    )


def test_watermark_must_be_non_empty_string_in_json_object(table):
    expected_watermarks = {
        '{"highwatermark": "not available"}': "0001-01-01 00:00:00",
        '{"highwatermark": "7"}': "7",
    }
    invalid_inputs = [
        '{"highwatermark": 7}',
        '{"highwatermark": ""}',
        '{"highwatermark": "7"} x',
        '[{"highwatermark": "7"}]',
        None,
    ]
    result_df = definitions.with_high_watermark(
        table("system_parameter string", *expected_watermarks, *invalid_inputs)
    )
    assert dict(result_df.collect()) == expected_watermarks | dict.fromkeys(
        invalid_inputs
    )


def test_monitor_report_includes_idle_regions(filled):
    overrides = [
        {"start_time": "2024-01-01 23:59:00.9"},
        {"start_time": "2023-13-01 00:00:00"},
        {"region_code": "sa"},
    ]
    runs_df = filled(runs=[*overrides, {"region_code": "xx"}]).read(RUNS_TABLE)
    report_df = monitor.report(runs_df, "longest_job", day(2))
    assert rows(report_df, "region_code", "open_runs", "open_for_s") == [
        ("eu", 0, None),
        ("na", 2, 60),
        ("sa", 1, None),
    ]
    with pytest.raises(ValueError, match="tag"):
        monitor.report(runs_df, "everything")


def test_queue_entry_is_done_only_when_result_is_stored(warehouse, table, monkeypatch):
    queue = WorkQueue(warehouse, "queue", "key")
    results_df = table("key string, answer int", ("a", 1), ("unasked", 2))
    queue.add(table("key string", "a", "a", "b"))
    crash_before_commit(monkeypatch, 2)
    with pytest.raises(SimulatedCrash):
        queue.drain(results_df)
    assert rows(queue.entries()) == [("a", "WIP"), ("b", "WIP")]
    queue.drain(results_df)
    queue.add(table("key string", "a"))
    queue.drain(results_df.withColumn("answer", F.lit(9)))
    assert rows(queue.entries()) == [("a", "DONE", 1), ("b", "WIP", None)]
