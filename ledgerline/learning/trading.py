"""Learn a buy/sell/hold policy from daily bars and backtest it.

Each symbol has at most one bar per day, so the date range bounds the size of its window partition and account history.
"""

from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.values import deterministic_uniform, evaluate_once
from ledgerline.learning.sampling import SEED
from ledgerline.learning.series import TEST_DIVISOR
from ledgerline.sources import files

# The policy's input is a bit pattern: whether the close rose in each of the five steps between the previous six bars.
LOOKBACK_STEPS = 5
NUM_PATTERNS = 2**LOOKBACK_STEPS
OPENING_BALANCE = 10_000.0
# Cap on order size, so that a double still represents the share count exactly.
MAX_SHARES = 2.0**52


def prepare_trading_days(bars: DataFrame, seed: int = SEED) -> DataFrame:
    """Return each complete bar's ``price``, lookback ``pattern`` and ``traded`` flag (the latest 20% per symbol).

    ``next_return`` is the log return to the next price. It is null unless both bars are outside the traded period.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("bar_date")
    bar_count = F.count("*").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    closes = [
        F.lag("close_price", lag).over(symbol_window)
        for lag in range(1, LOOKBACK_STEPS + 2)
    ]
    up_bits = (
        F.when(later > earlier, 2**bit).otherwise(0)
        for bit, (later, earlier) in enumerate(pairwise(closes))
    )
    low = F.least("open_price", "close_price")
    high = F.greatest("open_price", "close_price")
    days = bars.select(
        "symbol",
        "bar_date",
        F.least(
            low
            + (high - low)
            * deterministic_uniform(F.struct("symbol", "bar_date"), seed),
            high,
        ).alias("price"),
        sum(up_bits).alias("pattern"),
        (
            (bar_count - F.row_number().over(symbol_window)) * TEST_DIVISOR < bar_count
        ).alias("traded"),
    )
    next_price = F.lead(F.when(~F.col("traded"), F.col("price"))).over(symbol_window)
    return days.withColumn("next_return", F.log(next_price) - F.log("price"))


@dataclass(frozen=True)
class Policy:
    """Maps each pattern to a ``stance`` from -1 (sell all shares) through 0 (hold) to 1 (invest the full balance)."""

    stances: list[float]
    largest_move: float
    hold_within: float

    @classmethod
    def fit(
        cls, days: DataFrame, largest_move: float = 0.2, hold_within: float = 0.25
    ) -> "Policy":
        """Rank patterns by mean forward return across all symbols, buying the top ranks and selling the bottom ones.

        Returns beyond ``largest_move``, such as splits and bad quotes, are clipped. Unseen patterns default to hold.
        """
        clipped = F.greatest(
            F.least("next_return", F.lit(largest_move)), F.lit(-largest_move)
        )
        mean_returns = (
            days.dropna(subset="next_return")
            .groupBy("pattern")
            .agg(F.avg(clipped.cast("decimal(18,12)")))
        )
        ranked = [
            pattern
            for _, pattern in sorted(
                (mean, pattern) for pattern, mean in mean_returns.collect()
            )
        ]
        stances = [0.0] * NUM_PATTERNS
        for rank, pattern in enumerate(ranked):
            stance = (2 * rank + 1) / len(ranked) - 1
            stances[pattern] = stance if abs(stance) > hold_within else 0.0
        return cls(stances, largest_move, hold_within)

    @classmethod
    def load_or_fit(cls, spark: SparkSession, path: str, days: DataFrame) -> "Policy":
        """Load the policy from ``path``, fitting and saving one first if none exists."""
        if not files.exists(spark, path):
            files.write_json(spark, path, asdict(cls.fit(days)))
        return cls(**files.read_json(spark, path))


def backtest(
    days: DataFrame, policy: Policy, opening_balance: float = OPENING_BALANCE
) -> DataFrame:
    """Simulate one account per symbol, with whole shares and no fees. Return one row per symbol and traded day."""
    stance = F.lit(policy.stances)[F.col("pattern")].alias("stance")
    orders = F.sort_array(F.collect_list(F.struct("bar_date", stance, "price"))).alias(
        "orders"
    )

    def make_account(cash: Column, held: Column, bought: Column) -> Column:
        return F.struct(
            cash.alias("balance"),
            held.alias("shares_held"),
            bought.alias("shares_bought"),
        )

    def apply_order(history: Column, order: Column) -> Column:
        prev = F.element_at(history, -1)
        max_buy_qty = F.floor(
            F.least(
                F.greatest(prev.balance, F.lit(0.0)) / order.price, F.lit(MAX_SHARES)
            )
        )
        buy_qty = F.floor(order.stance * max_buy_qty)
        sell_qty = F.floor(-order.stance * prev.shares_held)
        delta = F.when(order.stance > 0, buy_qty).otherwise(-sell_qty)
        updated = evaluate_once(
            delta,
            lambda n: make_account(
                prev.balance - n * order.price, prev.shares_held + n, n
            ),
        )
        return F.array_append(history, updated)

    history_schema = (
        "array<struct<balance: double, shares_held: bigint, shares_bought: bigint>>"
    )
    initial_history = F.array(
        make_account(F.lit(opening_balance), F.lit(0), F.lit(0))
    ).cast(history_schema)
    accounts = F.slice(
        F.aggregate("orders", initial_history, apply_order), 2, F.size("orders")
    ).alias("accounts")
    orders_by_symbol = days.filter("traded").groupBy("symbol").agg(orders)
    trades = orders_by_symbol.select(
        "symbol", F.inline(F.arrays_zip("orders", accounts))
    )
    stance = F.col("orders.stance")
    return trades.select(
        "symbol",
        "orders.bar_date",
        F.when(stance > 0, "buy")
        .when(stance < 0, "sell")
        .otherwise("hold")
        .alias("action"),
        F.abs(stance).alias("amount"),
        "orders.price",
        "accounts.*",
        F.expr("accounts.balance + accounts.shares_held * orders.price").alias(
            "net_worth"
        ),
    )


def account_results(
    trades: DataFrame, opening_balance: float = OPENING_BALANCE
) -> DataFrame:
    """Summarise a :func:`backtest` per symbol: profit, peak net worth, shares sold and sales value."""
    shares_sold = F.greatest(-F.col("shares_bought"), F.lit(0))
    return trades.groupBy("symbol").agg(
        (F.max_by("net_worth", "bar_date") - opening_balance).alias("profit"),
        F.greatest(F.max("net_worth"), F.lit(opening_balance)).alias(
            "highest_net_worth"
        ),
        F.sum(shares_sold).alias("shares_sold"),
        F.sum(shares_sold * F.col("price")).alias("sales_value"),
    )
