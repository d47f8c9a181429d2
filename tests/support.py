"""Helpers for comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.warehouse import Warehouse

LANDING_SCHEMA = "file_path string, modified_at timestamp_ntz, file_text string"
RESPONSE_SCHEMA = "response_id bigint, endpoint string, request string, fetched_at timestamp_ntz, body string"
# Synthetic strings that exercise edge cases in delimited files and JSON.
EDGE_CASE_STRINGS = (
    *(
        "",
        " ",
        "  padded  ",
        "NULL",
        "\\N",
        "#7",
        "a,b|c;d\te",
        '"',
        '""',
        '",',
        'said "stop"',
        "ends in \\",
        '\\"',
    ),
    *(
        "one\ntwo",
        "one\r\ntwo",
        "\r",
        "\n",
        "\x00",
        "\ufeffmark",
        "車両 🛴",
        "cafe\u0301",
        None,
    ),
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def values(df: DataFrame, column: str) -> list:
    return [row[0] for row in rows(df, column)]


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual_rows = rows(df)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())


def assert_maps(table, expression, cases: dict, data_type: str = "string") -> None:
    """Assert that ``expression`` maps each key of ``cases`` to its value."""
    df = table(f"given {data_type}", *cases).repartition(2)
    assert dict(df.select("given", expression(F.col("given"))).collect()) == cases


def crash_before_commit(monkeypatch, commit_number: int = 1) -> None:
    """Patch ``Warehouse`` to raise ``SimulatedCrash`` once, just before the n-th commit attempt from now."""
    original_commit, calls = Warehouse._try_commit, []

    def commit_or_crash(*args):
        calls.append(None)
        if len(calls) == commit_number:
            raise SimulatedCrash
        return original_commit(*args)

    monkeypatch.setattr(Warehouse, "_try_commit", commit_or_crash)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _sort_key(value):
    if isinstance(value, dict):
        return (1, sorted(map(_sort_key, value.items())))
    if isinstance(value, list | tuple):
        return (1, [_sort_key(entry) for entry in value])
    return (0,) if value is None else (2,) if value != value else (1, value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            found != found and wanted != wanted
        )
    return found == wanted
