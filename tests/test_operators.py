from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerline.functions.values import last_wins_map
from ledgerline.operators import (
    cleaning,
    latest,
    ordering,
    reshape,
    schemas,
    shards,
    totals,
)
from tests.support import rows, values


@pytest.fixture
def skewed(spark, many_partitions):
    """Return a skewed DataFrame where half the rows share a hot key and some keys are null."""
    key = F.when(F.col("id") % 2 == 0, "hot").when(
        F.col("id") % 7 > 0, (F.col("id") % 50).cast("string")
    )
    return spark.range(0, 4000, numPartitions=5).select(
        "id", key.alias("key"), F.hash("id").alias("noise")
    )


def test_group_position_and_previous_match_row_number_and_lag(skewed):
    window = Window.partitionBy("key").orderBy("noise", "id")
    numbered_df = ordering.with_group_position(
        skewed, ["key"], ["noise", "id"], "place"
    )
    assert rows(numbered_df) == rows(
        skewed.withColumn("place", F.row_number().over(window))
    )
    lagged_df = ordering.with_previous(skewed, ["key"], ["noise", "id"], "id", "before")
    assert rows(lagged_df) == rows(
        skewed.withColumn("before", F.lag("id").over(window))
    )


def test_group_position_spreads_hot_key_across_partitions(skewed):
    numbered_df = ordering.with_group_position(
        skewed, ["key"], ["id"], "place"
    ).withColumn("task", F.spark_partition_id())
    partition_counts = numbered_df.filter(F.col("key") == "hot").groupBy("task").count()
    assert max(values(partition_counts, "count")) < 1000


def test_with_position_handles_empty_input(skewed):
    assert ordering.with_position(skewed.filter("id < 0"), ["id"], "place").count() == 0


def test_group_total_matches_window_sum(skewed):
    totals_df = totals.with_group_total(
        skewed, ["key"], "total", F.sum, F.col("id"), spread_by="id"
    )
    assert rows(totals_df) == rows(
        skewed.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    )


def test_latest_rows_with_and_without_ties(table):
    df = table(
        "key int, at int, id int",
        (1, 5, 1),
        (1, 5, 2),
        (1, 5, 2),
        (1, 4, 9),
        (2, None, 1),
        (None, 3, 1),
    )
    assert rows(latest.latest_row(df, ["key"], ["at", "id"])) == [
        (None, 3, 1),
        (1, 5, 2),
        (2, None, 1),
    ]
    expected_ties = [(1, 5, 1, 3, False), (1, 5, 2, 3, True), (1, 5, 2, 3, True)]
    assert rows(latest.latest_with_ties(df, ["key"], "at", "id")) == expected_ties


def test_deduplicate_distinguishes_null_from_empty_string(table):
    df = table(
        "seq int, text string", (3, None), (1, None), (2, ""), (4, "a"), (5, "A")
    )
    assert rows(latest.deduplicate_keep_first(df, "seq")) == [
        (1, None, 2),
        (2, "", 1),
        (4, "a", 1),
        (5, "A", 1),
    ]


@pytest.mark.parametrize(
    ("first", "second", "wider"),
    [
        ("int", "bigint", "bigint"),
        ("bigint", "double", "double"),
        ("decimal(10,2)", "decimal(9,4)", "decimal(12,4)"),
        ("decimal(38,0)", "decimal(10,2)", "string"),
        ("date", "timestamp_ntz", "timestamp_ntz"),
        ("void", "boolean", "boolean"),
        ("int", "boolean", "string"),
    ],
)
def test_type_widening(spark, first, second, wider):
    assert (
        schemas.wider_type(
            DataType.fromDDL(first), DataType.fromDDL(second)
        ).simpleString()
        == wider
    )


def test_denylist_drops_columns_and_rejects_key_columns(table):
    df = table("id int, a int, b int, c int")
    assert schemas.drop_denied_columns(df, ["a", "b"], ["id"]).columns == ["id", "c"]
    with pytest.raises(ValueError, match="cannot be denied"):
        schemas.drop_denied_columns(df, ["ID"], ["id"])


def test_normalised_column_names_are_unique(table):
    renamed_df = schemas.normalise_column_names(
        table("`Serial No.` int, `SERIAL-NO` int"), "c_"
    )
    assert renamed_df.columns == ["c_serialno", "c_serialno_1"]


def test_map_to_columns_handles_special_characters_and_name_collisions(table):
    df = table(
        "id int, keys array<string>, texts array<string>",
        (1, ["a.b", "ID", "a.b", None, "`"], ["1", "2", "3"]),
    )
    map_df = df.select(
        "id", last_wins_map(F.col("keys"), F.col("texts")).alias("cells")
    )
    wide_df = reshape.map_to_columns(map_df, "cells", first=["z"])
    assert wide_df.first().asDict() == {
        "id": 1,
        "z": None,
        "ID_1": "2",
        "`": None,
        "a.b": "3",
    }


def test_map_to_columns_handles_high_cardinality_keys(spark):
    wide_df = reshape.map_to_columns(
        spark.range(1100).selectExpr("map('all', id, string(id), id) as cells"), "cells"
    )
    assert wide_df.columns == sorted(["all", *map(str, range(1100))])
    assert rows(wide_df.filter("all > 1097"), "0", "1098", "1099") == [
        (None, None, 1099),
        (None, 1098, None),
    ]


def test_json_field_over_depth_limit_does_not_affect_other_fields(table):
    nested = '{"é]": ' * 550 + "[" * 550 + '"\\"}"' + "]" * 550 + "}" * 550
    payloads = (
        f'{{"a": {nested}, "n": 7, "b": [{nested}]}}',
        f'{{"n": 7, "a": {nested}',
        f'{{"n": 7, "a": {nested[:-200]}',
    )
    parsed_df = reshape.with_document(table("text string", *payloads), F.col("text"))
    result = parsed_df.selectExpr(
        "try_variant_get(document, '$.n', 'int')",
        "regexp_count(to_json(document), 'deeply')",
    )
    assert rows(result) == [(None, None), (None, None), (7, 2)]


def test_fold_case_is_locale_independent(spark, table):
    locale_class = getattr(spark._jvm, "com.ibm.icu.util.ULocale")
    original_locale = locale_class.getDefault()
    df = table("text string", "ÉLI ivan").repartition(2)
    locale_class.setDefault(locale_class("tr"))
    try:
        folded_dfs = [cleaning.fold_case(df, case) for case in ("lower", "upper")]
        assert [values(result, "text") for result in folded_dfs] == [
            ["éli ivan"],
            ["ÉLI IVAN"],
        ]
        assert folded_dfs[0].schema == df.schema
    finally:
        locale_class.setDefault(original_locale)


def test_cleaning_rules_only_modify_string_columns(table):
    df = table(
        "id int, `a.b` string", (None, "N/A"), (2, None), (3, " Straße|n/a"), (4, "")
    )
    assert rows(cleaning.replace_value(df, "N/A", "?")) == [
        (None, "?"),
        (2, None),
        (3, " Straße|n/a"),
        (4, ""),
    ]
    assert rows(cleaning.fold_case(df, "upper"))[2] == (3, " STRASSE|N/A")
    assert rows(cleaning.fill_null_text(df, "-"))[:2] == [(None, "N/A"), (2, "-")]
    assert rows(cleaning.remove_text(df, "|"))[2] == (3, " Straßen/a")
    assert set(values(cleaning.stamp(df, datetime(2024, 7, 1)), "time_created")) == {
        datetime(2024, 7, 1)
    }


def test_round_robin_assigns_rows_in_byte_order(table, many_partitions):
    paths = table("path string", "b", "a b", "B", "\U0001f6f4", "\uff5e", "é")
    assignments = rows(
        shards.assign_round_robin(paths, "path", 4), "list_index", "client_no", "path"
    )
    assert assignments == [
        (0, 0, "B"),
        (1, 1, "a b"),
        (2, 2, "b"),
        (3, 3, "é"),
        (4, 0, "\uff5e"),
        (5, 1, "\U0001f6f4"),
    ]


def test_batches_include_every_distinct_value(table, many_partitions):
    batches = rows(
        shards.batch_distinct_values(
            table("symbol int", *range(41), *range(5)), "symbol", 20
        )
    )
    assert batches == [(1, list(range(20))), (2, list(range(20, 40))), (3, [40])]
