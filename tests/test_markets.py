import json
import math
import re
import statistics
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.markets import cards, chains, coins, queries, stocks
from tests.support import (
    LANDING_SCHEMA,
    RESPONSE_SCHEMA,
    assert_same_rows,
    day,
    get_query_plan,
    rows,
    read_stored_rows,
    values,
)

# The error and malformed API responses are synthetic.
POLLS = [
    (1, day(1), '{"A": 4, "B": 0, "C": 1}'),
    (2, day(2), '{"A": 9, "B": 1}'),
    (3, day(2), '{"A": 5, "B": null, "a": "7"}'),
    (4, day(3), '{"error": "too many requests"}'),
    (5, day(4), '{"A": 6.26, "B": 0, "C": 50}'),
    (6, day(5), '{"A": 99'),
]


@pytest.fixture
def polls(table):
    return table(
        RESPONSE_SCHEMA,
        *(
            (response_id, "coin_price", f"request {response_id}", fetched_at, body)
            for response_id, fetched_at, body in POLLS
        ),
    )


def test_prices_are_compared_with_previous_snapshot(warehouse, polls):
    price_changes = rows(
        coins.track_prices(polls, warehouse).filter(F.col("snapshot_at") > "2024-01-01")
    )
    assert [change[1:] for change in price_changes] == [
        ("A", 5, 4, False),
        ("B", 1, 0, True),
        ("A", 6.26, 5, True),
        ("B", 0, 1, False),
        ("C", 50, None, False),
    ]


def test_track_prices_deduplicates_overlapping_batches(warehouse, polls):
    for batch_filter in ("response_id <= 4", "response_id >= 5", "response_id >= 2"):
        coins.track_prices(polls.filter(batch_filter), warehouse)
    assert rows(warehouse.read(coins.ALERTS_TABLE), "snapshot_at", "ticker") == [
        (day(2), "B"),
        (day(4), "A"),
    ]
    assert values(warehouse.read(coins.UNPRICED_REQUESTS_TABLE), "request") == [
        "request 4",
        "request 6",
    ]
    history_df = warehouse.read(coins.HISTORY_TABLE).filter("ticker = 'A'")
    assert values(history_df, "price_text") == [
        "4.0000000000",
        "5.0000000000",
        "6.2600000000",
    ]


@pytest.mark.parametrize("runs", [[(1, 2), (3, 4, 5, 6)], [(5,), (1, 3), (2, 4, 6)]])
def test_history_and_alerts_are_independent_of_batching(warehouse, polls, runs):
    for response_ids in runs:
        coins.track_prices(
            polls.filter(F.col("response_id").isin(*response_ids)), warehouse
        )
    assert rows(warehouse.read(coins.ALERTS_TABLE)) == [
        (day(2), "B", 1, 0),
        (day(4), "A", 6.26, 5),
    ]
    assert values(
        warehouse.read(coins.HISTORY_TABLE).filter("ticker = 'A'"), "price"
    ) == [4, 5, 6.26]


def test_price_moves_shuffle_keys_include_ticker(
    warehouse, polls, many_partitions, capsys
):
    coins.track_prices(polls, warehouse)
    plan = get_query_plan(
        coins.price_moves(
            warehouse.read(coins.HISTORY_TABLE),
            warehouse.read(coins.SNAPSHOT_TIMES_TABLE),
        ),
        capsys,
    )
    assert all(
        "ticker" in keys for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    )


def test_polls_without_prices_are_excluded_from_snapshots(polls):
    assert rows(coins.latest_risers(polls)) == [("A", day(4), 6.26, day(2), 5)]
    assert rows(coins.latest_risers(polls.filter("response_id >= 4"))) == []


def test_quote_details_match_decimal_arithmetic(spark, data_dir):
    def format_decimal(value):
        return (
            f"{value.quantize(Decimal('1e-10'), ROUND_HALF_UP):f}"
            if isinstance(value, Decimal)
            else None
        )

    expected = []
    for response in read_stored_rows(data_dir, "api_responses"):
        try:
            quotes = json.loads(
                response["body"] or "", parse_float=Decimal, parse_int=Decimal
            ).get("RAW", {})
        except ValueError:
            continue
        for ticker, quote in quotes.items():
            metric_values = (
                format_decimal(quote.get("USD", {}).get(name))
                for name in ("PRICE", "VOLUME24HOURTO", "HIGHDAY", "LOWDAY")
            )
            expected.append(
                (
                    response["response_id"],
                    ticker,
                    response["fetched_at"],
                    *metric_values,
                )
            )
    assert_same_rows(queries.coin_quote_details(spark, data_dir), expected)


def test_store_quotes_ignores_non_numeric_values_and_accepts_custom_formatter(
    warehouse, table
):
    body = '{"RAW": {"A": {"USD": {"PRICE": "5", "HIGHDAY": 1.234567890123456789e8, "LOWDAY": [1]}}, "7": null}}'
    responses_df = table(
        RESPONSE_SCHEMA, (1, "", "", day(1), body), (2, "", "", day(1), '{"RAW": [1]}')
    )
    stored_per_run = [
        rows(
            coins.store_quotes(responses_df, warehouse, "quotes"),
            "ticker",
            *coins.QUOTE_FIELDS,
        )
        for _ in range(2)
    ]
    assert stored_per_run == [
        [
            ("7", None, None, None, None),
            ("A", None, None, "123456789.0123456789", None),
        ],
        [],
    ]
    formatted_df = coins.store_quotes(
        responses_df, warehouse, "other", lambda df: df.select("response_id")
    )
    assert rows(formatted_df) == [(1,), (2,)]


def test_parse_quote_downloads_returns_last_day(table):
    header = "Date,Close,Close,Close,Open,Volume,Low\r\n\r\n,A,B,A,B,B,B\n"
    wide_csv = header + "2024-01-01,1,1,1,1,1,1\n2024-02-30,2,3e1,NaN,inf,5d\n\n"
    quotes_df = stocks.parse_quote_downloads(
        table(
            LANDING_SCHEMA,
            ("f", day(1), wide_csv),
            ("no day", day(1), "Date,Close\n,A\n"),
        )
    )
    actual = rows(
        quotes_df,
        "symbol",
        "quote_date",
        "close_price",
        "open_price",
        "volume",
        "low_price",
    )
    assert actual == [("A", None, -1, -1, -1, -1), ("B", None, 30, -1, -1, -1)]


def test_stock_quotes_match_reference_parser(spark, data_dir):
    expected = []
    for file in read_stored_rows(data_dir, "landing_files"):
        lines = [line.split(",") for line in file["file_text"].splitlines() if line]
        if file["file_path"].startswith("quotes/") and len(lines) > 2:
            cells = dict(zip(zip(lines[0], lines[1]), lines[-1]))
            for symbol in set(lines[1][1:]):
                metric_values = (
                    float(cells.get((metric, symbol)) or "nan")
                    for metric in stocks.METRICS.values()
                )
                filled_values = (
                    value if math.isfinite(value) else -1.0 for value in metric_values
                )
                expected.append(
                    (
                        file["file_path"],
                        symbol,
                        date.fromisoformat(lines[-1][0]),
                        *filled_values,
                        file["modified_at"],
                    )
                )
    assert_same_rows(queries.track_stock_quotes(spark, data_dir), expected)


def test_day_is_dropped_when_restated_bar_has_no_close_price(table):
    bar_versions = [
        (1, 1, 5.0),
        (2, 1, 6.0),
        (2, 2, None),
        (3, 1, float("nan")),
        (4, 1, 9.0),
        (4, 2, 8.0),
        (4, 2, 8.0),
    ]
    bars_df = table("bar_date int, loaded_at int, close_price double", *bar_versions)
    constant_columns = dict.fromkeys(
        ["symbol", "open_price", "high_price", "low_price", "volume"], F.lit(1)
    )
    assert rows(
        stocks.closing_price_changes(bars_df.withColumns(constant_columns))
    ) == [(1, 4, 8.0, 5.0, 3.0)]


def test_price_ranges_are_95_percent_confidence_intervals(spark, data_dir):
    prices = defaultdict(list)
    for sale in read_stored_rows(data_dir, "card_trades"):
        price_match = re.fullmatch(
            r"\$ ?(\d{1,10}(\.\d\d?)?)",
            (sale["price"] or "").strip(" ").replace(",", ""),
        )
        if (
            price_match
            and sale["card_set"] is not None
            and (athlete := (sale["athlete"] or "").strip(" "))
        ):
            prices[athlete.upper(), sale["card_set"]].append(float(price_match[1]))
    actual = queries.card_price_ranges(spark, data_dir).collect()
    assert len(actual) == len(prices)
    for athlete, card_set, count, min_price, mean, low, high in actual:
        sale_prices = prices[athlete, card_set]
        assert (count, float(min_price), mean) == pytest.approx(
            (len(sale_prices), min(sale_prices), statistics.mean(sale_prices))
        )
        assert (low is None) == (count < 10)
        if low != high:
            t_values = np.linspace(low - mean, high - mean, 20_001) / (
                statistics.stdev(sale_prices) / math.sqrt(count)
            )
            norm_constant = math.exp(
                math.lgamma(count / 2) - math.lgamma((count - 1) / 2)
            ) / math.sqrt((count - 1) * math.pi)
            assert np.trapezoid(
                norm_constant * (1 + t_values**2 / (count - 1)) ** (-count / 2),
                t_values,
            ) == pytest.approx(0.95)


def test_confidence_interval_requires_ten_sales(table):
    sales = (
        [(" zoë a", "ten", "$ 0.10")] * 10
        + [("Zoë A", "nine", "$ 1")] * 9
        + [("Other", "ten", "$ 1")]
    )
    ranges_df = cards.athlete_price_ranges(
        table("athlete string, card_set string, price string", *sales).repartition(3),
        "Oë",
    )
    assert rows(ranges_df, "athlete", "sale_count", "low", "high") == [
        ("ZOË A", 9, None, None),
        ("ZOË A", 10, 0.1, 0.1),
    ]


@pytest.mark.parametrize("blocks_per_part", [100, 6, 2])
def test_hash_chains_are_independent_of_chunk_size(
    warehouse, table, setting, blocks_per_part
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    entries = [("long" if i % 3 else "short", i, f"é|{i}") for i in range(14)]
    head_hashes = defaultdict(lambda: "Genesis Block")
    block_counts = defaultdict(int)
    expected = []
    for chain, sequence, payload in entries:
        previous_hash = head_hashes[chain]
        head_hashes[chain] = sha256(
            f"{payload}-{head_hashes[chain]}".encode()
        ).hexdigest()
        block_counts[chain] += 1
        expected.append(
            (
                chain,
                sequence,
                payload,
                block_counts[chain],
                previous_hash,
                head_hashes[chain],
            )
        )
    entries_df = table(
        "chain string, sequence bigint, payload string", *reversed(entries)
    )
    blocks_df = chains.store_chains(
        entries_df, warehouse, "chains", blocks_per_part, parts_per_pass=2
    )
    assert_same_rows(blocks_df, expected)
    assert (
        rows(chains.broken_blocks(blocks_df, warehouse.read("chains_register"))) == []
    )


def test_detects_tampered_blocks(warehouse, table):
    entries_df = table(
        "chain string, sequence bigint, payload string",
        *(("a", n, "sale") for n in range(1, 11)),
    )
    blocks_df = chains.store_chains(entries_df, warehouse, "chains")
    # Simulate tampering: alter two payloads (recomputing the hash for one), delete a block and truncate the chain.
    forged_df = blocks_df.withColumn(
        "payload",
        F.when(F.col("block_no").isin(2, 4), "forged").otherwise(F.col("payload")),
    )
    recomputed_hash = F.when(
        F.col("block_no") == 4,
        F.sha2(F.concat_ws("-", "payload", "previous_hash"), 256),
    )
    tampered_df = forged_df.withColumn(
        "block_hash", F.coalesce(recomputed_hash, "block_hash")
    ).filter("block_no not in (7, 9, 10)")
    expected = [
        (2, "altered", 2),
        (5, "unlinked", 5),
        (7, "missing", 7),
        (9, "missing", 10),
    ]
    assert (
        rows(
            chains.broken_blocks(tampered_df, warehouse.read("chains_register")).drop(
                "chain"
            )
        )
        == expected
    )


def test_hash_chains_are_validated_against_register(table):
    first_hash = sha256(b"-Genesis Block").hexdigest()
    blocks_df = table(
        "chain int, block_no bigint, payload string, previous_hash string, block_hash string",
        *[(1, 1, "", "Genesis Block", first_hash)] * 2,
        (2, 1, "", None, sha256(b"-").hexdigest()),
        (4, 2**63 - 1, "", "", None),
    )
    register_df = table(
        "chain int, block_count bigint, head_hash string",
        (1, 1, first_hash),
        (2, 1, first_hash),
        (3, 5, ""),
    )
    assert [row[::2] for row in rows(chains.broken_blocks(blocks_df, register_df))] == [
        (1, "repeated"),
        (2, "unlinked"),
        (2, "wrong_head"),
        (3, "missing"),
        (4, "altered"),
        (4, "extra"),
    ]
