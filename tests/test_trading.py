import math
from datetime import date, timedelta
from itertools import groupby

import pytest

from ledgerline.learning import queries, trading
from ledgerline.learning.trading import Policy
from ledgerline.markets.stocks import PRICE_COLUMNS
from tests.support import rows, read_stored_rows

BARS_SCHEMA = "symbol string, bar_date date, open_price double, close_price double"


def build_trading_days(table, close_prices):
    bars = (
        ("A", date(2024, 1, 1) + timedelta(day_offset), close, close)
        for day_offset, close in enumerate(close_prices)
    )
    return trading.prepare_trading_days(table(BARS_SCHEMA, *bars))


def test_policy_learns_price_cycle_from_training_split_only(table):
    close_prices = [10.0, 11.0, 12.0, 11.0] * 25
    policy = Policy.fit(build_trading_days(table, close_prices))
    assert (
        Policy.fit(build_trading_days(table, close_prices[:80] + [99.0] * 20)) == policy
    )
    trades_df = trading.backtest(build_trading_days(table, close_prices), policy)
    result = trading.account_results(trades_df).first()
    assert (
        trades_df.count() == 20
        and result.profit > 1000
        and result.sales_value >= 10 * result.shares_sold > 0
    )


def test_saved_policy_is_loaded_without_refitting(spark, table, tmp_path):
    path = str(tmp_path / "policy.json")
    fitted_policy = Policy.load_or_fit(
        spark, path, build_trading_days(table, [1.0, 2.0] * 20)
    )
    assert (
        Policy.load_or_fit(spark, path, build_trading_days(table, []))
        == fitted_policy
        != Policy.fit(build_trading_days(table, []))
    )


def test_account_balances_reconcile_with_orders(spark, data_dir):
    bars = sorted(
        read_stored_rows(data_dir, "stock_bars"), key=lambda bar: bar["loaded_at"]
    )
    latest_bars = {(bar["symbol"], bar["bar_date"]): bar for bar in bars}
    valid_keys = sorted(
        key
        for key, bar in latest_bars.items()
        if all(0 < (bar[name] or 0) < math.inf for name in PRICE_COLUMNS)
        and bar["volume"] is not None
        and bar["volume"] >= 0
    )
    keys_per_symbol = [
        list(keys) for _, keys in groupby(valid_keys, lambda key: key[0])
    ]
    trades = rows(queries.backtest_trading_policy(spark, data_dir))
    assert [trade[:2] for trade in trades] == [
        key for keys in keys_per_symbol for key in keys[-math.ceil(len(keys) / 5) :]
    ]

    share_deltas = set()
    for _, symbol_trades in groupby(trades, lambda trade: trade[0]):
        cash, shares = 10_000, 0
        for symbol, day, action, amount, price, *account in symbol_trades:
            low, high = sorted(
                latest_bars[symbol, day][name] for name in ("open_price", "close_price")
            )
            share_delta = {
                "buy": int(amount * int(cash / price)),
                "sell": -int(amount * shares),
                "hold": 0,
            }[action]
            cash = cash - share_delta * price
            shares = shares + share_delta
            assert low <= price <= high and 0 <= amount <= 1
            assert account == pytest.approx([cash, shares, cash + shares * price])
            share_deltas.add(share_delta)
    assert min(share_deltas) < 0 < max(share_deltas)
