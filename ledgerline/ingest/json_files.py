"""Load files containing JSON arrays of flat records into a string-typed table with schema evolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import documents
from ledgerline.functions.names import column_name, named
from ledgerline.functions.oversized import parse_oversized_array
from ledgerline.functions.text import is_full_match, normalise_placeholders
from ledgerline.functions.values import last_wins_map
from ledgerline.operators.cleaning import first_failure_reason
from ledgerline.operators.reshape import (
    explode_numbered,
    widen,
    with_computed,
    with_document,
)
from ledgerline.operators.totals import with_totals
from ledgerline.session import cached, materialise
from ledgerline.sources.landing import list_hidden_files, read_listed, watch_folder
from ledgerline.sources.warehouse import Snapshot, Transaction, Warehouse
from ledgerline.streaming.consumer import Consumer

# The source of each loaded record. Names derived from JSON keys never contain a hyphen, so these cannot collide.
LINEAGE_COLUMNS = {"file_path": "file-path", "record_no": "record-no"}
CELLS_COLUMN = "all-cells"
UNREADABLE_REASON = "unreadable_file"
FLAT_OBJECT_PATTERN = rf'\{{(?:[^"\[{{]++|{documents.STRING_TOKEN})*+'

# Text column widths for all-null columns, short values and very long values.
EMPTY_COLUMN_WIDTH = 20
SHORT_LENGTH, SHORT_WIDTH = 20, 40
LONG_LENGTH, LONG_WIDTH = 2000, 4000


def json_records(landing_df: DataFrame) -> DataFrame:
    """Return one row per array element, with ``record_no`` and either ``cells`` or a ``reason`` and ``rejected`` text.

    ``cells`` maps column names to strings, preserving number formatting. A file with no elements yields one row with a
    null ``record_no``; its reason is set if the file is neither empty nor a JSON array.
    """
    text = documents.merge_concatenated_arrays(F.col("file_text"))
    parsed_df = with_document(landing_df, text, prune=False)
    with_oversized_df = parsed_df.withColumn(
        "oversized", parse_oversized_array(F.when(F.col("document").isNull(), text))
    )
    arrays_df = with_oversized_df.select(
        "file_path",
        "modified_at",
        (F.col("file_text") == "").alias("is_empty"),
        documents.elements(F.col("document")).alias("parsed"),
        "oversized",
        # VARIANT sorts keys and reformats numbers, so extract cells from each element's raw text.
        F.coalesce(
            F.transform("oversized", documents.quote_numbers),
            F.from_json(
                documents.quote_numbers(text),
                "array<string>",
                documents.UNLIMITED_LENGTH_OPTIONS,
            ),
        ).alias("written"),
    )
    flagged_df = arrays_df.withColumn(
        "is_unreadable", F.isnull("parsed") & F.isnull("oversized") & ~F.col("is_empty")
    )
    array_columns = (
        F.coalesce(name, F.array()).alias(name)
        for name in ("parsed", "oversized", "written")
    )
    zipped = F.when(~F.col("is_unreadable"), F.arrays_zip(*array_columns))
    items_df = explode_numbered(
        flagged_df, zipped, "record_no", "item", keep_empty=True
    )
    is_object = F.coalesce(
        F.col("item.oversized").startswith("{"),
        documents.is_object(F.col("item.parsed")),
    )
    pairs = F.from_json(
        "item.written", "map<string,string>", documents.UNLIMITED_LENGTH_OPTIONS
    )
    with_pairs_df = with_computed(items_df, "pairs", F.when(is_object, pairs))
    with_names_df = with_computed(
        with_pairs_df, "names", F.transform(F.map_keys("pairs"), column_name)
    )
    reject_conditions = {
        UNREADABLE_REASON: F.col("is_unreadable"),
        "not_an_object": F.col("record_no").isNotNull()
        & F.col("pairs").isNull()
        & ~is_object,
        "empty_object": F.size("names") == 0,
        "nested_value": ~is_full_match(F.col("item.written"), FLAT_OBJECT_PATTERN),
        "key_without_name": F.array_contains("names", ""),
        "key_too_long": F.col("record_no").isNotNull() & F.col("pairs").isNull(),
    }
    validated_df = with_computed(
        with_names_df, "reason", first_failure_reason(reject_conditions)
    )
    is_accepted = F.col("reason").isNull()
    cells = last_wins_map(
        F.col("names"), F.transform(F.map_values("pairs"), documents.unmarked)
    )
    return with_computed(validated_df, "cells", F.when(is_accepted, cells)).select(
        "file_path",
        "modified_at",
        "is_empty",
        "record_no",
        "reason",
        "cells",
        F.when(
            ~is_accepted, F.coalesce("item.oversized", F.to_json("item.parsed"))
        ).alias("rejected"),
    )


def summarise_file_outcomes(records_df: DataFrame) -> DataFrame:
    """Aggregate :func:`json_records` output into a read outcome and loaded and rejected record counts per file."""
    is_element = F.col("record_no").isNotNull()
    is_accepted = F.col("reason").isNull()
    is_unreadable = F.col("reason") == UNREADABLE_REASON
    outcome = (
        F.when(F.col("is_empty"), "empty")
        .when(is_unreadable, "unreadable")
        .otherwise("processed")
    )
    return records_df.groupBy("file_path", outcome.alias("outcome")).agg(
        F.count_if(is_element & is_accepted).alias("loaded_records"),
        F.count_if(is_element & ~is_accepted).alias("rejected_records"),
    )


def build_file_report(landing_df: DataFrame) -> DataFrame:
    """Return a dry-run load report with per-file outcomes and overall totals."""
    outcomes_df = materialise(summarise_file_outcomes(json_records(landing_df)))
    return with_totals(
        outcomes_df,
        total_loaded=F.sum("loaded_records"),
        total_rejected=F.sum("rejected_records"),
    )


def text_width(longest: Column) -> Column:
    """Return a column width with headroom: the length rounded up to one significant digit, multiplied by 1.5."""
    magnitude = F.pow(F.lit(10), F.length(longest.cast("string")) - 1)
    return (
        F.when(longest.isNull(), EMPTY_COLUMN_WIDTH)
        .when(longest <= SHORT_LENGTH, SHORT_WIDTH)
        .when(longest >= LONG_LENGTH, LONG_WIDTH)
        .otherwise((F.ceil(longest / magnitude) * magnitude * 1.5).cast("int"))
    )


def compute_column_widths(landing_df: DataFrame) -> DataFrame:
    """Return the columns and text widths a database table needs to store all accepted records in these files."""
    cells_df = json_records(landing_df).select(
        F.explode("cells").alias("column_name", "value")
    )
    max_length = F.max(F.length("value"))
    return cells_df.groupBy("column_name").agg(
        F.count("value").alias("filled_values"),
        max_length.alias("max_length"),
        text_width(max_length).alias("width"),
    )


class JsonIngest:
    """Loads each file into ``table`` once, updating ``<table>_ledger`` and ``<table>_rejects`` in the same commit.

    Unreadable files are not recorded in the ledger, and :meth:`load` retries them after they are modified.
    Each record is stored as a map, with the column names tracked in ``<table>_columns``, so a file with many keys adds
    no overhead to other records. :meth:`read` expands the map into one column per name.
    """

    def __init__(self, warehouse: Warehouse, table: str):
        self.warehouse = warehouse
        self.table = table
        self.columns = f"{table}_columns"
        self.ledger = f"{table}_ledger"
        self.rejects = f"{table}_rejects"

    def load(self, landing_df: DataFrame) -> None:
        """Load the given files, skipping any that have already been processed."""
        with self.warehouse.transaction() as change:
            self._apply(change, landing_df)

    def consumer(self) -> Consumer:
        """Return a consumer that is the streaming equivalent of :meth:`load`."""
        return Consumer(self.warehouse, f"ingest_{self.table}", self._apply)

    def load_folder(self, root: str) -> None:
        """Load new files under ``root``, regardless of age or name. Previously loaded files are never reopened."""
        self.consumer().catch_up(watch_folder(self.warehouse.spark, root))
        hidden_files_df = self._pending(
            self.warehouse.snapshot(), list_hidden_files(self.warehouse.spark, root)
        )
        if not hidden_files_df.isEmpty():
            self.load(read_listed(hidden_files_df))

    def read(self) -> DataFrame:
        """Return the table in wide format, with columns in first-seen order and nulls for missing values."""
        snapshot = self.warehouse.snapshot()
        column_names = [
            name for _, name in sorted(snapshot.read(self.columns).collect())
        ]
        return widen(snapshot.read(self.table), CELLS_COLUMN, column_names)

    def cells(self) -> DataFrame:
        """Return the table in long format (one row per value), whose schema stays fixed as columns are added."""
        lineage_columns = (
            named(stored_name).alias(name)
            for name, stored_name in LINEAGE_COLUMNS.items()
        )
        values = F.explode(CELLS_COLUMN).alias("column_name", "cell_value")
        return (
            self.warehouse.read(self.table)
            .select(*lineage_columns, values)
            .dropna(subset="cell_value")
        )

    def _pending(self, tables: Snapshot, files_df: DataFrame) -> DataFrame:
        if not tables.has(self.ledger):
            return files_df
        unreadable_df = tables.read(self.rejects).filter(
            F.col("reason") == UNREADABLE_REASON
        )
        new_files_df = files_df.join(tables.read(self.ledger), "file_path", "left_anti")
        return new_files_df.join(
            unreadable_df, ["file_path", "modified_at"], "left_anti"
        )

    def _apply(self, change: Transaction, landing_df: DataFrame) -> None:
        with cached(
            json_records(
                self._pending(change, landing_df.filter(F.col("file_text") != ""))
            )
        ) as records_df:
            cleaned_cells = F.transform_values(
                "cells", lambda _, value: normalise_placeholders(value)
            )
            lineage_columns = (
                F.col(name).alias(stored_name)
                for name, stored_name in LINEAGE_COLUMNS.items()
            )
            names_df = records_df.select(
                F.explode(F.map_keys("cells")).alias("column_name")
            ).distinct()
            if change.has(self.columns):
                names_df = names_df.join(
                    change.read(self.columns), "column_name", "left_anti"
                )
            change.append_each(
                {
                    self.table: records_df.dropna(subset="cells").select(
                        *lineage_columns, cleaned_cells.alias(CELLS_COLUMN)
                    ),
                    self.columns: names_df.select(
                        F.lit(change.version).cast("bigint").alias("since"),
                        "column_name",
                    ),
                    self.rejects: records_df.dropna(subset="reason").drop(
                        "is_empty", "cells"
                    ),
                    self.ledger: summarise_file_outcomes(records_df)
                    .filter(F.col("outcome") == "processed")
                    .drop("outcome"),
                }
            )
