"""Sale price statistics for trading cards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import dollar_amount
from ledgerline.functions.statistics import t_critical, has_multiple_values
from ledgerline.functions.text import null_if_empty, upper_case
from ledgerline.operators.reshape import with_computed

# Minimum sample size for a meaningful confidence interval.
MIN_SALES = 10


def price_intervals(
    sales: DataFrame, keys: Sequence[str], price_col: str, confidence: float = 0.95
) -> DataFrame:
    """Return each group's sale count, min and mean price, and Student's t interval (``low``, ``high``) for the mean."""
    summary = sales.groupBy(*keys).agg(
        F.count(price_col).alias("sale_count"),
        F.min(price_col).alias("min_price"),
        F.try_divide(F.sum(price_col).cast("double"), F.count(price_col)).alias(
            "mean_price"
        ),
        F.when(has_multiple_values(F.col(price_col)), F.stddev_samp(price_col))
        .otherwise(0.0)
        .alias("spread"),
    )
    count = F.col("sale_count")
    mean = F.col("mean_price")
    margin = F.when(
        count >= MIN_SALES,
        t_critical(count - 1, confidence) * F.col("spread") / F.sqrt(count),
    )
    return summary.withColumns({"low": mean - margin, "high": mean + margin}).drop(
        "spread"
    )


def athlete_price_ranges(
    trades: DataFrame, name_contains: str | None = None
) -> DataFrame:
    """Compute :func:`price_intervals` per athlete and card set, optionally filtering athletes by a name substring."""
    normalized = trades.withColumn(
        "athlete", upper_case(null_if_empty(F.trim("athlete")))
    )
    if name_contains:
        normalized = normalized.filter(
            F.col("athlete").contains(upper_case(F.lit(name_contains)))
        )
    sales = with_computed(normalized, "amount", dollar_amount(F.col("price"))).select(
        "athlete", "card_set", "amount"
    )
    return price_intervals(sales.dropna(), ["athlete", "card_set"], "amount")


def set_totals(sales: DataFrame) -> DataFrame:
    """Return the count, sum, minimum and maximum of the parseable prices in each card set."""
    valid_sales = with_computed(sales, "amount", dollar_amount(F.col("price"))).dropna(
        subset="amount"
    )
    return valid_sales.groupBy("card_set").agg(
        F.count("*").alias("sale_count"),
        F.sum("amount").alias("total_price"),
        F.min("amount").alias("min_price"),
        F.max("amount").alias("max_price"),
    )
