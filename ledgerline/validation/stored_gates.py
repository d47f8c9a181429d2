"""Threshold gates stored as jobs, with the query, comparison and threshold encoded in the job arguments."""

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from ledgerline.functions.arguments import argument_value
from ledgerline.functions.documents import as_written, members, quote_numbers
from ledgerline.functions.text import is_full_match
from ledgerline.operators.reshape import with_document
from ledgerline.runs import NO_HOLD, JOBS_TABLE
from ledgerline.session import run_concurrently, stored, new_work_folder
from ledgerline.sources.systems import System
from ledgerline.sources.tables import create_dataframe
from ledgerline.sources.warehouse import Warehouse
from ledgerline.validation.gates import COMPARISONS

log = logging.getLogger(__name__)

GATE_COMMAND = "data_profile"
VERDICTS_TABLE = "gate_verdicts"
QUERY_RESULT_SCHEMA = "query string, observed bigint"
QUERIES_PER_WAVE = 10_000
# Matches any potential table name. False positives are harmless, since binding an unused table costs nothing.
TABLE_CANDIDATE_PATTERN = re.compile(
    r"(?:\b(?:from|join)\s+|,\s*)([A-Za-z_]\w*|`[^`{}]+`)", re.IGNORECASE
)
QUALIFIED_TABLE_PATTERN = re.compile(
    r"(\b(?:from|join)\s+)(\w+(?:\.\w+)+)", re.IGNORECASE
)
# Matches single-table queries where the table name can safely be replaced with another name for the same table.
SINGLE_TABLE_QUERY_PATTERN = re.compile(
    r"(\s*select\s+\w+\([\w*]+\)\s+from\s+)(\w+)(\s+where\s(?:(?!from|\2).)*|\s*)",
    re.I | re.S,
)
# SQL that can execute arbitrary code: JVM reflection, dynamically built function names and script transforms.
UNSAFE_SQL_PATTERN = re.compile(
    r"""\b(?:reflect|try_reflect|java_method|identifier)[`\s]*(?:\(|/\*|--)|\busing\s*(?:r?['"]|/\*|--)""",
    re.I,
)
# SQLSTATE classes caused by the query itself: cardinality, invalid data, unsupported feature, syntax, user-raised.
QUERY_ERROR_PATTERN = re.compile(r"SQLSTATE: (?:21|22|0A|42|P0)")


def run_stored_gates(
    warehouse: Warehouse, system: System, resolve_table: Callable[[str], str] = str
) -> DataFrame:
    """Run all gate jobs that are not on hold against a system. Return one row per gate, with its ``status``.

    Each result is written to the job's ``system_parameter`` as ``indicator``. A gate is invalid if its query does not
    return a single integer, its comparison or threshold cannot be parsed, or its SQL is not a query, executes
    arbitrary code or reads a file by path. Invalid gates get status FAIL and their jobs are left unchanged. A scan
    failure fails the whole run instead of a single gate. ``resolve_table`` maps a name in a query to the system's
    table name. Gates that run the same query on the same table share one scan.
    """
    arguments = F.col("job_argument")
    comparison = argument_value(arguments, "matching_operator")
    threshold = argument_value(arguments, "threshold_value")
    with warehouse.transaction() as txn:
        jobs_df = txn.read(JOBS_TABLE).filter(
            (F.col("job_command") == GATE_COMMAND) & (F.col("hold_flag") == NO_HOLD)
        )
        parsed_df = jobs_df.select(
            "job_id",
            argument_value(arguments, "query_condition").alias("query"),
            F.when(
                is_full_match(comparison, f"(?i){'|'.join(COMPARISONS)}"),
                F.lower(comparison),
            ).alias("comparison"),
            F.when(is_full_match(threshold, r"-?\d{1,18}"), threshold)
            .cast("bigint")
            .alias("threshold"),
        )
        gates_df = stored(parsed_df.dropna(), "gates")
        metrics_df = gates_df.join(
            _run_gate_queries(
                gates_df.select("query").distinct(), system, resolve_table
            ).dropna(),
            "query",
        )
        evaluated_df = (
            jobs_df.select("job_id")
            .join(metrics_df, "job_id", "left")
            .select(
                "job_id",
                F.when(F.isnull("observed"), "FAIL").otherwise("DONE").alias("status"),
                "observed",
                "comparison",
                "threshold",
                _meets_threshold().alias("passed"),
            )
        )
        results_df = txn.replace(VERDICTS_TABLE, evaluated_df)
        updates_df = jobs_df.join(
            results_df.select("job_id", "passed").dropna(), "job_id"
        )
        txn.upsert(JOBS_TABLE, _with_indicator(updates_df), ["job_id"])
    return results_df


def _meets_threshold() -> Column:
    observed = F.col("observed")
    threshold = F.col("threshold")
    comparison = F.col("comparison")
    return F.coalesce(
        *(
            F.when(comparison == name, op(observed, threshold))
            for name, op in COMPARISONS.items()
        )
    )


def _run_gate_queries(
    queries_df: DataFrame, system: System, resolve_table: Callable[[str], str]
) -> DataFrame:
    """Fetch and run queries in bounded batches. Return each result, or null if it is not a single integer."""
    spark = queries_df.sparkSession
    tables = set(system.table_names())
    output_dir = new_work_folder(spark, "gate-answers")

    def normalise_query(query: str) -> str:
        match = SINGLE_TABLE_QUERY_PATTERN.fullmatch(query)
        return f"{match[1]}`{resolve_table(match[2])}`{match[3]}" if match else query

    def run_query(query: str) -> int | None:
        names = {name.strip("`") for name in TABLE_CANDIDATE_PATTERN.findall(query)}
        input_dfs = {
            name.lower(): system.read(resolve_table(name))
            for name in names
            if resolve_table(name) in tables
        }
        observed = _whole_number(spark, query, input_dfs)
        # Treat dotted names as tables only as a fallback, since they can also be columns: extract(year from t.day).
        quoted_query = QUALIFIED_TABLE_PATTERN.sub(r"\1`\2`", query)
        return (
            run_query(quoted_query)
            if observed is None and quoted_query != query
            else observed
        )

    pending = (query for (query,) in queries_df.toLocalIterator())
    while True:
        batch = {
            query: normalise_query(query) for query in islice(pending, QUERIES_PER_WAVE)
        }
        unique_queries = {normalised: query for query, normalised in batch.items()}
        with _disable_sql_on_files(spark):
            results = dict(
                zip(
                    unique_queries,
                    run_concurrently(spark, run_query, unique_queries.values()),
                )
            )
        rows = [(query, results[normalised]) for query, normalised in batch.items()]
        create_dataframe(spark, rows, QUERY_RESULT_SCHEMA).write.mode("append").parquet(
            output_dir
        )
        if len(batch) < QUERIES_PER_WAVE:
            return spark.read.schema(QUERY_RESULT_SCHEMA).parquet(output_dir)


def _whole_number(
    spark: SparkSession, query: str, tables: dict[str, DataFrame]
) -> int | None:
    """Run a query and return its result if it is a single integer, otherwise None.

    The SQL is wrapped in a subquery so that non-query statements are rejected. Each table is exposed as a CTE.
    """
    if UNSAFE_SQL_PATTERN.search(query):
        log.warning("the gate query %r would run foreign code", query)
        return None
    bindings = {f"table{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"`{name}` as (select * from {{{placeholder}}})"
        for name, placeholder in zip(tables, bindings)
    )
    subquery = query.replace("{", "{{").replace("}", "}}") if bindings else query
    try:
        result_df = spark.sql(
            f"{'with ' + ctes if ctes else ''} select * from (\n{subquery}\n)",
            **bindings,
        )
        is_integer = len(result_df.schema) == 1 and _is_integer_type(
            result_df.schema[0].dataType
        )
        rows = (
            result_df.toDF("value").select(F.col("value").try_cast("bigint")).take(2)
            if is_integer
            else []
        )
    except (Py4JJavaError, PySparkException) as error:
        if not _is_query_error(error):
            raise
        log.warning("the gate query %r failed: %s", query, error)
        return None
    return rows[0][0] if len(rows) == 1 else None


def _is_query_error(error: Exception) -> bool:
    """Check if the query caused the error. Use only the outermost SQLSTATE, as a read failure can wrap any cause."""
    message = str(error)
    return isinstance(error, AnalysisException) or bool(
        QUERY_ERROR_PATTERN.match(message, max(message.find("SQLSTATE: "), 0))
    )


def _is_integer_type(kind: DataType) -> bool:
    return isinstance(kind, IntegralType) or (
        isinstance(kind, DecimalType) and kind.scale == 0
    )


@contextmanager
def _disable_sql_on_files(spark: SparkSession) -> Iterator[None]:
    conf_key = "spark.sql.runSQLOnFiles"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _with_indicator(jobs_df: DataFrame) -> DataFrame:
    """Set ``indicator`` to ``passed`` in the ``system_parameter`` JSON, preserving the other fields as written."""
    other_fields = F.map_filter(
        members(F.col("document")), lambda key, _: key != "indicator"
    )
    indicator = F.create_map(F.lit("indicator"), F.col("passed").cast("variant"))
    updated_json = as_written(
        F.to_json(F.coalesce(F.map_concat(other_fields, indicator), indicator))
    )
    parsed_df = with_document(jobs_df, quote_numbers(F.col("system_parameter")))
    return parsed_df.withColumn("system_parameter", updated_json).drop(
        "document", "passed"
    )
