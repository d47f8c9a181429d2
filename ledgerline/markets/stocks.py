"""Parse wide-format stock quote downloads into rows, and build clean time series from daily bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.delimited import fields, lines
from ledgerline.functions.numbers import finite
from ledgerline.functions.text import is_full_match
from ledgerline.functions.values import all_of
from ledgerline.operators.reshape import explode_numbered, with_computed
from ledgerline.sources.warehouse import Warehouse

NO_QUOTE = -1.0
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
# Maps each output column to its metric name in the downloaded file.
METRICS = {
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}


def parse_quote_downloads(landing_files: DataFrame) -> DataFrame:
    """Parse each file's last day into one row per symbol. Missing or non-numeric values become -1.

    Files have two header rows, giving each column's metric and then its symbol, followed by one row per day.
    """
    with_lines = with_computed(
        landing_files, "lines", F.array_remove(lines(F.col("file_text")), "")
    )
    parsed = with_lines.filter(F.size("lines") > 2).select(
        "file_path",
        F.col("modified_at").alias("time_created"),
        fields(F.element_at("lines", 1)).alias("metric"),
        fields(F.element_at("lines", 2)).alias("symbol"),
        fields(F.element_at("lines", -1)).alias("value"),
    )
    day = F.col("value")[0]
    with_date = parsed.withColumn(
        "quote_date",
        F.when(is_full_match(day, r"\d{4}-\d\d-\d\d"), day).try_cast("date"),
    )
    cells = explode_numbered(
        with_date, F.arrays_zip("metric", "symbol", "value"), "column_no", "cell"
    )
    quote_cells = cells.filter((F.col("column_no") > 1) & (F.col("cell.symbol") != ""))
    metric_values = quote_cells.withColumn("figure", _parse_number(F.col("cell.value")))

    def get_last_value(metric: str) -> Column:
        metric_column_no = F.when(F.col("cell.metric") == metric, F.col("column_no"))
        return F.coalesce(F.max_by("figure", metric_column_no), F.lit(NO_QUOTE))

    quotes = metric_values.groupBy(
        "file_path", "cell.symbol", "quote_date", "time_created"
    ).agg(*(get_last_value(metric).alias(name) for name, metric in METRICS.items()))
    return quotes.select("file_path", "symbol", "quote_date", *METRICS, "time_created")


def ingest_downloads(
    landing_files: DataFrame, warehouse: Warehouse, table: str
) -> DataFrame:
    """Append quotes from files not yet ingested into ``table``, and return the appended rows."""
    with warehouse.transaction() as txn:
        return txn.append(
            table,
            parse_quote_downloads(txn.unseen(table, landing_files, ["file_path"])),
        )


def latest_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and date, keeping the most recent load since it corrects earlier ones.

    This leaves at most one row per symbol per day regardless of reloads, so a window partitioned by symbol is safe.
    """
    latest_values = (
        F.max_by(name, "loaded_at").alias(name) for name in (*PRICE_COLUMNS, "volume")
    )
    return bars.groupBy("symbol", "bar_date").agg(*latest_values)


def closing_series(bars: DataFrame) -> DataFrame:
    """Return ``symbol``, ``bar_date`` and ``close`` for days with a finite, positive closing price."""
    valid_bars = latest_bars(bars).filter(finite(F.col("close_price")) > 0)
    return valid_bars.select("symbol", "bar_date", F.col("close_price").alias("close"))


def complete_bars(bars: DataFrame) -> DataFrame:
    """Return the deduplicated bars with finite, positive OHLC prices and a non-negative volume."""
    return latest_bars(bars).filter(
        all_of(finite(F.col(name)) > 0 for name in PRICE_COLUMNS)
        & (F.col("volume") >= 0)
    )


def closing_price_changes(bars: DataFrame) -> DataFrame:
    """Return each close with its ``previous_close`` and the difference (``step``), omitting each symbol's first day."""
    previous_close = F.lag("close").over(
        Window.partitionBy("symbol").orderBy("bar_date")
    )
    lagged = (
        closing_series(bars)
        .withColumn("previous_close", previous_close)
        .dropna(subset="previous_close")
    )
    return lagged.withColumn("step", F.col("close") - F.col("previous_close"))


def _parse_number(text: Column) -> Column:
    is_decimal = is_full_match(
        text, r" *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *"
    )
    return finite(F.when(is_decimal, text).try_cast("double"))
