import pytest
from pyspark.sql import functions as F

from ledgerline.learning import levels, queries
from ledgerline.learning.features import Encoding
from ledgerline.learning.levels import Levels
from tests.support import get_query_plan, rows


@pytest.mark.parametrize("broadcast_bytes", [levels.BROADCAST_BYTES, 0])
def test_high_cardinality_levels_get_unique_indices(
    spark, tmp_path, monkeypatch, many_partitions, broadcast_bytes
):
    monkeypatch.setattr(levels, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(levels, "COMMON_LEVELS", 100)
    clinic_no = F.when(F.col("id") < 50_000, F.col("id")).when(F.col("id") < 70_000, 7)
    records_df = spark.range(80_000).select(
        clinic_no.alias("number"),
        F.lpad(clinic_no.cast("string"), 5, "0").alias("clinic"),
    )
    Encoding.fit(records_df, ["clinic"]).save(spark, str(tmp_path / "encoding"))
    encoding = Encoding.load(spark, str(tmp_path / "encoding"))
    assert rows(encoding.names()) == [
        (index, f"clinic={index + 1:05}") for index in range(49_999)
    ]

    vectors_df = encoding.with_model_vector(records_df, "vector").select(
        "number", F.unwrap_udt("vector").alias("vector")
    )
    expected = "if(number > 0, array(int(number - 1)), array())"
    assert (
        vectors_df.filter(
            f"vector.size = 49999 AND vector.indices = {expected}"
        ).count()
        == vectors_df.count()
        == 80_000
    )


def test_large_dictionary_shuffle_join_matches_broadcast_lookup(
    table, monkeypatch, many_partitions, capsys
):
    train_df = table(
        "a string, b int",
        *[("common", 1)] * 8,
        ("0", 2),
        ("é", None),
        ("", 10),
        ("\U0001f6f4", 1),
        ("～", 1),
    )
    dictionary = Levels.fit(train_df, ["a", "b"])
    records_df = train_df.union(
        table("a string, b int", ("unseen", 3), (None, None))
    ).distinct()
    expected = [
        [None, None],
        [0, 1],
        [1, 2],
        [2, 0],
        [None, None],
        [3, None],
        [4, 0],
        [5, 0],
    ]
    assert [
        row[-1] for row in rows(dictionary.look_up(records_df, "found"))
    ] == expected
    monkeypatch.setattr(levels, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(levels, "COMMON_LEVELS", 4)
    joined_df = dictionary.look_up(records_df, "found")
    assert (
        "SortMergeJoin" in get_query_plan(joined_df, capsys)
        and [row[-1] for row in rows(joined_df)] == expected
    )


def test_new_levels_are_appended_without_reindexing(
    spark, table, tmp_path, many_partitions
):
    initial_df = table(
        "`a.b` string, empty int", ("m", None), ("x", None), ("x", None), (None, None)
    )
    Levels.fit(initial_df, initial_df.columns).save(str(tmp_path / "levels"))
    saved_levels = Levels.load(spark, str(tmp_path / "levels"))
    extended_levels = saved_levels.extended(
        table(initial_df.schema, ("z", 10), ("", 9), ("x", None))
    )
    assert rows(extended_levels.listed(since=saved_levels)) == [
        ("a.b", "", 2, 1, True),
        ("a.b", "m", 0, 1, False),
        ("a.b", "x", 1, 3, False),
        ("a.b", "z", 3, 1, True),
        ("empty", "10", 0, 1, True),
        ("empty", "9", 1, 1, True),
    ]
    assert rows(extended_levels.look_up(initial_df, "found")) == rows(
        saved_levels.look_up(initial_df, "found")
    )
    assert rows(extended_levels.extended(initial_df.limit(0)).listed()) == rows(
        extended_levels.listed()
    )


def test_one_hot_indices_match_dense_vector(table):
    records_df = table(
        "a string, b string, x int",
        ("p", "u", 1),
        ("q", None, 2),
        ("r", "v", 3),
        (None, "w", 4),
    )
    encoding = Encoding.fit(records_df, records_df.columns)
    for vector, active_indices in rows(
        encoding.with_ones(encoding.with_array(records_df, "vector"), "ones"),
        "vector",
        "ones",
    ):
        assert active_indices == [
            index for index, value in enumerate(vector[:-1]) if value
        ]


def test_encode_and_scale_one_hot_encodes_every_clinic(spark, data_dir, folder_of):
    patient_df = (
        spark.read.parquet(f"{data_dir}/patient_records.parquet")
        .limit(1)
        .drop("record_id", "clinic")
    )
    replicated_df = patient_df.withColumn(
        "record_id", F.explode(F.sequence(F.lit(0), F.lit(10_099)))
    )
    input_dir = folder_of(
        patient_records=replicated_df.withColumn(
            "clinic", F.format_string("%05d", "record_id")
        )
    )
    encoded_df = queries.encode_and_scale(spark, input_dir)
    assert (
        encoded_df.filter(
            "size(features) = 10111 AND array_position(features, 1d) = record_id"
        ).count()
        == 10_100
    )
