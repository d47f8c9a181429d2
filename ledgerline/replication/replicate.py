"""Replicate a table: extract, stage, apply, validate row counts, and advance the watermark."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.schemas import (
    conform_to_schema,
    wider_schema,
    drop_denied_columns,
)
from ledgerline.replication.marks import filter_by_watermark, next_mark
from ledgerline.replication.settings import ReplicationSettings
from ledgerline.replication.unchanged import digests
from ledgerline.sources import files
from ledgerline.sources.delimited import DelimitedFormat
from ledgerline.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplicationResult:
    """The result of a load. ``mark`` is the watermark for the next load; it advances only if validation passed."""

    passed: bool
    source_rows: int
    checked_rows: int
    mark: str | None
    applied: bool


def get_watermark(warehouse: Warehouse, target: str) -> str | None:
    return warehouse.snapshot().state.get(_watermark_key(target))


def set_watermark(warehouse: Warehouse, target: str, watermark: str | None) -> None:
    """Set the watermark manually, to onboard an externally loaded table or force a reload."""
    with warehouse.transaction() as txn:
        txn.state[_watermark_key(target)] = watermark


def replicate(
    source: DataFrame, warehouse: Warehouse, settings: ReplicationSettings
) -> ReplicationResult:
    """Replicate ``source`` to a warehouse table, starting from the table's stored watermark."""
    return replicate_from_watermark(
        source, warehouse, settings, get_watermark(warehouse, settings.target)
    )


def replicate_from_watermark(
    source: DataFrame,
    warehouse: Warehouse,
    settings: ReplicationSettings,
    watermark: str | None,
) -> ReplicationResult:
    """Replicate ``source`` to a warehouse table, starting from the given watermark.

    The source is extracted once, to delimited files that are retained for auditing. The staging table, target and
    watermark are committed atomically, so an interrupted job is safe to rerun. If row count validation fails, the
    applied rows are still committed but the watermark does not advance, so the next run reprocesses them.
    """
    projected = drop_denied_columns(
        source, settings.denied_columns, settings.key_columns
    )
    extract = filter_by_watermark(projected, settings, watermark)
    validate_extract_only = settings.large or settings.mode == "hist"
    # Count before loading so that concurrent inserts into the source cannot fail a non-exact count check.
    source_rows = (extract if validate_extract_only else source).count()

    with warehouse.transaction() as txn:
        _stage(txn, extract, settings)
        should_apply = _check_and_record_digest(txn, settings)
        if should_apply:
            _apply(txn, settings)
        loaded_df = txn.read(
            settings.stage if validate_extract_only else settings.target
        )
        checked_rows, new_watermark = loaded_df.agg(
            F.count("*"), next_mark(settings.mark_columns)
        ).first()
        passed = (
            source_rows == checked_rows
            if settings.exact_match
            else source_rows <= checked_rows
        )
        if passed and settings.mode == "incr":
            watermark = txn.state[_watermark_key(settings.target)] = (
                new_watermark or watermark
            )

    if not passed:
        log.warning(
            "%s has %d rows, but its source has %d",
            settings.target,
            checked_rows,
            source_rows,
        )
    return ReplicationResult(passed, source_rows, checked_rows, watermark, should_apply)


def _stage(txn: Transaction, extract: DataFrame, settings: ReplicationSettings) -> None:
    """Write the extract to files and overwrite the staging table from them, using the widened target schema."""
    target_schema = (
        txn.schema(settings.target) if txn.has(settings.target) else extract.schema
    )
    df = conform_to_schema(extract, wider_schema(target_schema, extract.schema))
    # Pad single-column data: a null would otherwise be written as an empty line and skipped on read.
    padded = df.withColumn("_end", F.lit("")) if len(df.columns) == 1 else df
    folder = files.new_subfolder(f"{txn.root}/extracts", settings.target)
    file_format = DelimitedFormat()
    file_format.write(padded, folder)
    txn.replace(
        settings.stage,
        conform_to_schema(
            file_format.read(txn.spark, folder, padded.schema), df.schema
        ),
    )


def _check_and_record_digest(txn: Transaction, settings: ReplicationSettings) -> bool:
    """Return whether the staged data needs to be applied, and store its digest for the next run."""
    state_key = f"extract_digest:{settings.target}"
    previous_digest = txn.state.get(state_key)
    current_digest = None
    if settings.skip_unchanged:
        current_digest = [
            settings.mode,
            digests(txn.read(settings.stage)).first()["digest"],
        ]
    txn.state[state_key] = current_digest
    return current_digest is None or current_digest != previous_digest


def _apply(txn: Transaction, settings: ReplicationSettings) -> None:
    if settings.mode == "full" or not txn.has(settings.target):
        txn.create(settings.target, txn.schema(settings.stage))
    else:
        txn.delete_keys(settings.target, txn.read(settings.stage), settings.key_columns)
    txn.append_table(settings.target, settings.stage)


def _watermark_key(target: str) -> str:
    return f"mark:{target}"
