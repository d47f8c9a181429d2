import pytest
import yaml

from ledgerline.cli import main
from tests.support import values


@pytest.fixture
def command(spark, warehouse, folder_of, tmp_path):
    """Return a CLI runner for a single-table source. Dict and list arguments are passed as YAML files."""
    source_dir = folder_of(trips=spark.range(5).selectExpr("id", "'note' as note"))
    systems = {
        "source": {"kind": "parquet", "root": source_dir},
        "warehouse": {"kind": "warehouse", "root": warehouse.root},
        "named": {
            "kind": "catalog",
            "database": "from_the_command_line",
            "location": str(tmp_path / "named"),
        },
    }

    def to_cli_arg(index, arg):
        if isinstance(arg, str):
            return arg
        (tmp_path / f"{index}.yaml").write_text(yaml.safe_dump(arg))
        return str(tmp_path / f"{index}.yaml")

    return lambda *args: main(
        [to_cli_arg(*entry) for entry in enumerate([*args, "--systems", systems])]
    )


def test_jobs_command_lists_available_jobs(capsys):
    assert main(["jobs"]) == 0
    assert "compare_cells" in capsys.readouterr().out


def test_builtin_job_writes_output(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "monitor_oldest_open",
                "--data",
                data_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "region_code") == [
        "eu",
        "na",
        "sa",
    ]


def test_replication_resumes_from_watermark_and_target_matches_source(
    command, warehouse
):
    jobs = {
        "nightly": "source_object:trips;cdc_type:primary_key;timestamp_col:id;table_size:large"
    }
    assert [command("replicate", jobs) for _ in range(2)] == [0, 0]
    assert values(warehouse.read("job_results"), "source_rows") == [0, 5]
    assert command("compare", "source.trips", "warehouse.trips", "--by", "cells") == 0
    assert command("reconcile", "source", "warehouse") == 0


def test_failed_checks_and_usage_errors_set_exit_code(command, capsys):
    gate = {
        "name": "many",
        "query": "select count(*) from {trips}",
        "comparison": "greater",
        "threshold": 5,
    }
    assert command("gates", "source", [gate]) == 1
    with pytest.raises(SystemExit, match="2"):
        command("show", "elsewhere.trips")
    assert "elsewhere" in capsys.readouterr().err


def test_appends_and_compacts_table(command, warehouse):
    assert [command("append", "source.trips", "copy") for _ in range(2)] + [
        command("compact", "copy")
    ] == [0, 0, 0]
    assert (warehouse.read("copy").columns, warehouse.read("copy").count()) == (
        ["id", "note", "time_created"],
        10,
    )
    assert len(warehouse.snapshot().tables["copy"].folders) == 1


def test_registers_runs_and_validates_jobs(command, warehouse, data_dir):
    table_names = ("job_defs", "job_runs", "run_results", "column_catalog")
    jobs_df = warehouse.adopt(
        **{name: f"{data_dir}/{name}.parquet" for name in table_names}
    ).read("job_defs")
    assert command("register", "warehouse.column_catalog") == 0
    assert command("runs", "all", "--reports", "warehouse.run_results") == 0
    assert (
        warehouse.read("job_defs").count() > jobs_df.count()
        and warehouse.read("job_runs_archive").count() > 0
    )
    assert command("stored-gates", "source") == 1
    with pytest.raises(SystemExit, match="2"):
        command("runs", "finish")


def test_detects_and_repairs_drift_after_validated_load(command, warehouse, tmp_path):
    for percent, exit_code in ((90, 1), (80, 0)):
        checks = {
            "positive": {"rows_where": "id > 0", "percent": percent},
            "small": {"measure": "max(id)", "high": 4},
        }
        assert (
            command("offer", "source.trips", "copy", checks, "--delivery", "first")
            == exit_code
        )
    (tmp_path / "box").mkdir()
    (tmp_path / "box" / "more.yaml").write_text("{file: more.csv, table_name: copy}")
    (tmp_path / "box" / "more.csv").write_text("900,stray")
    assert command("drop-box", str(tmp_path / "box")) == 0
    assert command("compare", "source.trips", "warehouse.copy", "--hashes") == 1
    assert command("repair", "source.trips", "copy") == 0
    assert values(warehouse.read("copy"), "id") == [0, 1, 2, 3, 4]


def test_extends_saved_categorical_levels(spark, command, folder_of, tmp_path):
    folder_of(later=spark.range(4, 7))
    initial_path, extended_path, output_path = (
        str(tmp_path / name) for name in ("first", "second", "listed")
    )
    assert command("levels", "source.trips", initial_path, "--features", "id") == 0
    assert (
        command(
            "levels",
            "source.later",
            extended_path,
            "--extend",
            initial_path,
            "--output",
            output_path,
        )
        == 0
    )
    assert values(spark.read.parquet(output_path).filter("is_new"), "level") == [
        "5",
        "6",
    ]


def test_file_ingestion_commands_load_json(command, warehouse, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('[{"speed": 7}]')
    assert (
        command("load-files", str(tmp_path / "in"), "mixed", "--columns", "speed int")
        == 0
    )
    assert (
        command(
            "load-json",
            str(tmp_path / "in" / "a.csv"),
            "huge",
            "--columns",
            "speed int",
        )
        == 0
    )
    assert (
        values(warehouse.read("mixed"), "speed")
        == values(warehouse.read("huge"), "speed")
        == [7]
    )
    assert (
        command("ingest", str(tmp_path / "in"), "loose")
        == command("widen", "loose")
        == 0
    )
    assert "speed" in capsys.readouterr().out


def test_provisions_and_polls_tables_and_trains_models(
    spark, command, warehouse, folder_of, tmp_path
):
    folder_of(
        points=spark.range(60).selectExpr("id", "id % 2 AS label", "id % 2 * 1.5 AS x")
    )
    assert command("provision", "source", "named") == 0
    assert (
        command("poll", "named.points", "points", "--stamp", "x") == 0
        and warehouse.read("points").count() == 60
    )
    assert (
        command("traffic", str(tmp_path / "feed"), "traffic", "--delay-hours", "0.5")
        == 0
    )
    assert (
        command(
            "search",
            "named.points",
            "label",
            {"decision_tree": {"maxDepth": [1]}},
            str(tmp_path / "best"),
        )
        == 0
    )
    folder_of(vectors=spark.range(6).selectExpr("id", "array(id % 2) AS place"))
    assert command("cluster", "source.vectors", "place", "c", "0") == 0
    assert values(warehouse.read("c_centres"), "centre") == [[0], [1]]
