"""Ingest deliveries from a drop folder. Each delivery is a headerless CSV file and a YAML manifest::

    file: rides-0042.csv.gz     # relative to the manifest
    compression: gzip           # or none, which is the default
    table_name: rides

A run uses a small, fixed number of Spark jobs per target table, regardless of the number of pending deliveries.
"""

import posixpath
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.functions import delimited
from ledgerline.functions.text import is_full_match, null_if_empty
from ledgerline.functions.values import any_of, is_true, string_array_literal
from ledgerline.operators.cleaning import first_failure_reason
from ledgerline.operators.schemas import union_all
from ledgerline.session import stored, get_parallelism
from ledgerline.sources.listing import list_files, open_stream
from ledgerline.sources.record_ranges import PART_BYTES, open_range, record_ranges
from ledgerline.sources.warehouse import Transaction, Warehouse

MANIFEST_NAME_PATTERN = r"\.ya?ml\z"
COMPRESSIONS = {"none": None, "gzip": "gzip"}
# Optional lineage column, populated with each record's manifest path instead of a CSV field.
DELIVERED_BY = "delivered_by"
BLOCK_BYTES = 1 << 22
FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
COMPLETE_RECORDS_PATTERN = re.compile(
    rb"(?:%b(?:,%b)*+\n)*+" % (FIELD_PATTERN, FIELD_PATTERN)
)

MANIFEST_SCHEMA = pa.schema(
    dict.fromkeys(["manifest", "file_path", "compression", "table_name"], pa.string())
)
BLOCK_SCHEMA = pa.schema(
    {"manifest": pa.string(), "table_name": pa.string(), "block": pa.binary()}
)


@dataclass(frozen=True)
class DropFolderLoader:
    """Appends each delivery under ``root`` to the existing table named in its manifest, atomically and idempotently.

    Fields are mapped to columns by position and cast to the column types. ``patterns`` sets optional validation
    regexes by type, such as ``{"bigint": "[0-9]+"}``. Empty lines are skipped, empty fields become null, and
    whitespace is preserved. Uncompressed files larger than ``part_bytes`` are split across tasks.
    """

    warehouse: Warehouse
    root: str
    ledger: str = "drop_box_ledger"
    patterns: Mapping[str, str] = field(default_factory=dict)
    part_bytes: int = PART_BYTES

    def run(self) -> DataFrame:
        """Process all pending manifests in a single transaction and return their ledger entries.

        ``outcome`` is ``loaded`` or the first applicable error: ``bad_manifest``, ``unknown_table``,
        ``missing_file``, ``unreadable_file`` or ``bad_record``. Failed deliveries are retried on the next run.
        """
        listing = list_files(self.warehouse.spark, self.root)
        with self.warehouse.transaction() as txn:
            deliveries = self._deliveries(txn, listing)
            records = _records(deliveries.where("fault IS NULL"), self.part_bytes)
            tables = [
                name for (name,) in records.select("table_name").distinct().collect()
            ]
            typed_dfs = {
                name: self._bound(records, name, txn.schema(name)) for name in tables
            }

            unreadable = records.where("fields IS NULL").selectExpr(
                "manifest", "'unreadable_file' AS flaw"
            )
            invalid = (
                df.where("is_unfit").selectExpr("manifest", "'bad_record' AS flaw")
                for df in typed_dfs.values()
            )
            errors = (
                union_all([unreadable, *invalid])
                .groupBy("manifest")
                .agg(F.max("flaw").alias("flaw"))
            )
            failed = stored(errors, "flawed-deliveries")
            valid = {
                name: df.join(failed, "manifest", "left_anti").select("row.*")
                for name, df in typed_dfs.items()
            }
            txn.append_each(valid)

            outcome = F.coalesce("fault", "flaw", F.lit("loaded")).alias("outcome")
            results = deliveries.join(failed, "manifest", "left").select(
                "manifest", "file_path", "table_name", outcome
            )
            return txn.upsert(self.ledger, results, ["manifest"])

    def _deliveries(self, change: Transaction, listing: DataFrame) -> DataFrame:
        """Parse the pending manifests, adding each data file's ``path`` and any pre-load error as ``fault``."""
        pending = listing.where(
            F.col("file_path").rlike(MANIFEST_NAME_PATTERN)
        ).selectExpr("file_path AS manifest", "path")
        if change.has(self.ledger):
            pending = pending.join(
                change.read(self.ledger).where("outcome = 'loaded'"),
                "manifest",
                "left_anti",
            )
        repartitioned = pending.repartition(get_parallelism(change.spark))
        manifests = repartitioned.mapInArrow(
            _read_manifests, from_arrow_schema(MANIFEST_SCHEMA)
        )
        target_tables = string_array_literal(
            name for name in change.tables if name != self.ledger
        )
        failure_conditions = {
            "bad_manifest": F.isnull("file_path"),
            "unknown_table": ~F.array_contains(target_tables, F.col("table_name")),
            "missing_file": F.isnull("path"),
        }
        deliveries = manifests.join(
            listing.select("file_path", "path", "size_bytes"), "file_path", "left"
        )
        return stored(
            deliveries.withColumn("fault", first_failure_reason(failure_conditions)),
            "deliveries",
        )

    def _bound(self, records: DataFrame, table: str, schema: StructType) -> DataFrame:
        """Cast each record for ``table`` to a typed ``row`` struct, flagging invalid records with ``is_unfit``."""
        columns = [column for column in schema if column.name != DELIVERED_BY]
        values = []
        violations = [F.size("fields") != len(columns)]
        for index, column in enumerate(columns):
            text = null_if_empty(F.get("fields", index))
            pattern = self.patterns.get(column.dataType.simpleString())
            value = (
                F.when(is_full_match(text, pattern), text) if pattern else text
            ).try_cast(column.dataType)
            values.append(value.alias(column.name))
            violations.append(text.isNotNull() & value.isNull())
        if DELIVERED_BY in schema.names:
            values.append(F.col("manifest").alias(DELIVERED_BY))
        table_df = records.where(F.col("table_name") == table)
        return table_df.select(
            "manifest",
            F.struct(*values).alias("row"),
            is_true(any_of(violations)).alias("is_unfit"),
        )


def _records(deliveries: DataFrame, part_bytes: int) -> DataFrame:
    """Parse each record into ``fields``. A null value marks a file that could not be fully read as UTF-8."""
    uncompressed = deliveries.where("compression = 'none'").withColumns(
        {"delimiter": F.lit(","), "line_end": F.lit("\n")}
    )
    splits = deliveries.join(record_ranges(uncompressed, part_bytes), "path", "left")
    repartitioned = splits.repartition(get_parallelism(deliveries.sparkSession))
    blocks = repartitioned.mapInArrow(_read_blocks, from_arrow_schema(BLOCK_SCHEMA))
    record_array = F.coalesce(
        delimited.records(F.try_validate_utf8(F.col("block").cast("string"))),
        F.array(F.lit(None)),
    )
    records = blocks.select(
        "manifest", "table_name", F.explode(record_array).alias("record")
    )
    return stored(
        records.withColumn("fields", delimited.fields(F.col("record"))).drop("record"),
        "delivered-records",
    )


def _read_manifests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_parse_manifest(**row) for row in batch.to_pylist()], MANIFEST_SCHEMA
        )


def _parse_manifest(manifest: str, path: str) -> dict:
    try:
        with open_stream(path) as stream:
            content = yaml.safe_load(stream.read())
    except (OSError, ValueError, yaml.YAMLError):
        content = None
    spec = content if isinstance(content, dict) else {}
    file = spec.get("file")
    table = spec.get("table_name")
    compression = str(spec.get("compression") or "none").lower()
    if not (
        isinstance(file, str) and isinstance(table, str) and compression in COMPRESSIONS
    ):
        return {"manifest": manifest}
    file_path = posixpath.normpath(posixpath.join(posixpath.dirname(manifest), file))
    return {
        "manifest": manifest,
        "file_path": file_path,
        "compression": compression,
        "table_name": table,
    }


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for delivery in (row for batch in batches for row in batch.to_pylist()):
        for block in _iter_record_blocks(delivery):
            yield pa.RecordBatch.from_pylist(
                [delivery | {"block": block}], BLOCK_SCHEMA
            )


def _open_data_file(delivery: dict) -> pa.NativeFile:
    if delivery["low"] is None:
        return open_stream(delivery["path"], COMPRESSIONS[delivery["compression"]])
    return open_range(delivery["path"], delivery["low"], delivery["high"])


def _iter_record_blocks(delivery: dict) -> Iterator[bytes | None]:
    """Stream a file or byte range in record-aligned blocks to limit memory use. Yield None on a read error."""
    try:
        with _open_data_file(delivery) as stream:
            buffer = b""
            while chunk := stream.read(max(BLOCK_BYTES, len(buffer))):
                end = COMPLETE_RECORDS_PATTERN.match(buffer).end()
                if end:
                    yield buffer[:end]
                buffer = buffer[end:] + chunk
            yield buffer
    except (OSError, pa.ArrowException):
        yield None
