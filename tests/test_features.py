import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.learning import features, models, queries, sampling, scores
from ledgerline.learning.features import Encoding
from tests.support import assert_same_rows, rows, read_stored_rows, values

NAN, INFINITY = float("nan"), float("inf")
COLUMNS = ["kind", "size", "flat", "nothing"]


@pytest.fixture
def records(table):
    return table(
        "id int, kind string, size double, flat int, nothing double",
        (1, "b", 1.0, -5, None),
        (2, "B", 5.0, -5, NAN),
        (3, "é", INFINITY, None, None),
        (4, None, NAN, -5, None),
        (5, "", None, -5, None),
    )


@pytest.fixture(scope="module")
def patients(data_dir):
    return (
        pd.DataFrame(read_stored_rows(data_dir, "patient_records"))
        .set_index("record_id")
        .sort_index()
    )


def test_null_and_nan_count_as_one_distinct_value(records):
    roles = rows(
        features.feature_roles(records.drop("id")), "column_name", "distinct_values"
    )
    assert roles == [("flat", 2), ("kind", 5), ("nothing", 1), ("size", 4)]


def test_impute_fills_or_drops_missing_values(records):
    imputed_rows = rows(features.impute(records, COLUMNS))
    assert imputed_rows[2:] == [
        (3, "é", 3.0, -5.0, None),
        (4, None, 3.0, -5.0, None),
        (5, "", 3.0, -5.0, None),
    ]
    assert values(features.impute(records, ["kind", "size"], "drop"), "id") == [1, 2]
    with pytest.raises(ValueError, match="mode"):
        features.impute(records, COLUMNS, "guess")


def test_reloaded_encoding_transforms_unseen_records(spark, records, table, tmp_path):
    Encoding.fit(records, COLUMNS).save(spark, f"{tmp_path}/encoding")
    encoding = Encoding.load(spark, f"{tmp_path}/encoding")
    assert rows(encoding.names()) == list(
        enumerate(["kind=B", "kind=b", "kind=é", "size", "flat", "nothing"])
    )
    vectors_df = encoding.with_array(records, "vector").select("id", "vector")
    assert rows(vectors_df)[1:3] == [
        (2, [1, 0, 0, 1, 0, None]),
        (3, [0, 0, 1, None, None, None]),
    ]
    assert rows(vectors_df.select("id", encoding.restore("size", F.col("vector"))))[
        :3
    ] == [(1, 1), (2, 5), (3, None)]
    unseen_df = table(
        "kind string, size double, flat int, nothing double", ("new", None, 8, 1.0)
    )
    assert encoding.with_array(unseen_df, "vector", fill=True).first().vector == [
        0,
        0,
        0,
        0.5,
        0,
        0,
    ]


def test_encoded_records_match_pandas(spark, data_dir, patients):
    numeric_pdf = patients[queries.NUMERIC_FEATURES]
    scaled_pdf = (numeric_pdf - numeric_pdf.min()) / (
        numeric_pdf.max() - numeric_pdf.min()
    )
    expected = pd.get_dummies(patients[queries.TEXT_FEATURES], drop_first=True).join(
        scaled_pdf
    )
    _, vectors, ages = zip(*rows(queries.encode_and_scale(spark, data_dir)))
    np.testing.assert_allclose(np.array(vectors, float), expected.to_numpy(float))
    np.testing.assert_allclose(np.array(ages, float), patients["age"])


def test_collinear_features_match_pandas(spark, data_dir, patients):
    corr_matrix = patients[[*queries.NUMERIC_FEATURES, "death_event"]].corr()
    label_corr = corr_matrix["death_event"].abs()
    expected = []
    for name in queries.NUMERIC_FEATURES:
        collinear = sorted(
            other
            for other in queries.NUMERIC_FEATURES
            if other != name and abs(corr_matrix[name][other]) > 0.8
        )
        expected.append(
            (
                name,
                corr_matrix["death_event"][name],
                collinear,
                all(label_corr[name] > label_corr[collinear]),
            )
        )
    assert not all(is_selected for *_, is_selected in expected)
    assert_same_rows(queries.drop_collinear_features(spark, data_dir), expected)


def test_collinearity_tie_keeps_first_feature(spark):
    df = spark.range(9).withColumns({"twin": F.col("id"), "flat": F.lit(1)})
    results = features.check_collinearity(df, ["twin", "id"], "flat")
    assert results == [("twin", None, ["id"], True), ("id", None, ["twin"], False)]


def test_train_test_split_is_uniform_and_deterministic(spark, data_dir):
    split_df = queries.split_train_test(spark, data_dir)
    split_rows = rows(split_df)
    halves = [split_rows[: len(split_rows) // 2], split_rows[len(split_rows) // 2 :]]
    for subset in [
        split_rows,
        *halves,
        *([row for row in split_rows if row[1] == label] for label in (0, 1, None)),
    ]:
        assert abs(
            sum(row[2] == "test" for row in subset) - len(subset) / 5
        ) <= 2 * math.sqrt(len(subset))
    assert rows(sampling.with_split(split_df.repartition(5), "record_id")) == split_rows


def test_oversampling_matches_majority_class_size_exactly(spark, many_partitions):
    label = (
        F.when(F.col("id") < 1, "a")
        .when(F.col("id") < 25_002, "b")
        .when(F.col("id") < 32_002, "c")
    )
    df = spark.range(32_005).withColumn("label", label)
    counts_df = sampling.with_oversampling_counts(df, "label", "id")
    assert rows(sampling.balanced_records(counts_df).groupBy("label").count()) == [
        (name, 25_001) for name in "abc"
    ]
    assert rows(counts_df.select("label", "copies").distinct()) == [
        ("a", 25_001),
        ("b", 1),
        ("c", 3),
        ("c", 4),
    ]
    assert counts_df.exceptAll(
        sampling.with_oversampling_counts(df.repartition(3), "label", "id")
    ).isEmpty()


def test_oversampling_balances_stored_records(spark, data_dir, patients):
    class_sizes = patients["death_event"].value_counts()
    totals = Counter()
    for _, label, copies, class_records, class_rows in queries.oversample_minority(
        spark, data_dir
    ).collect():
        assert (copies >= 1, class_records, class_rows) == (
            True,
            class_sizes[label],
            class_sizes.max(),
        )
        totals[label] += copies
    assert totals == {0: class_sizes.max(), 1: class_sizes.max()}


def test_classification_metrics_are_null_when_denominator_is_zero(table):
    outcomes = [
        ("mixed", 1, 1),
        ("mixed", 1, 0),
        ("mixed", 1, 0),
        ("mixed", 0, 1),
        ("mixed", 0, 0),
        ("quiet", 0, 0),
    ]
    metrics = scores.classification_metrics(F.col("actual"), F.col("predicted"))
    metrics_df = scores.aggregate_metrics(
        table("name string, actual int, predicted int", *outcomes), ["name"], metrics
    )
    assert_same_rows(
        metrics_df,
        [
            ("mixed", 1, 1, 2, 1, 0.4, 0.5, 1 / 3, 0.4),
            ("quiet", 0, 0, 0, 1, 1.0, None, None, None),
        ],
    )


def test_constant_series_have_no_r2_or_correlation(table):
    points = [
        ("flat", 1, 0.1, 0.1),
        ("flat", 2, 0.1, 0.3),
        ("flat", 3, 0.1, 0.1),
        ("single", 1, 100.0, 105.0),
    ]
    df = table(
        "name string, day int, actual double, predicted double", *points
    ).repartition(3)
    metrics_df = scores.aggregate_metrics(
        df, ["name"], scores.regression_metrics(F.col("actual"), F.col("predicted"))
    )
    assert rows(metrics_df, "points", "r2", "correlation") == [
        (1, None, None),
        (3, None, None),
    ]
    expected = [
        ("flat", 3, 0.0, 0.8, 1 / 3, 0.0, None),
        ("single", 1, None, 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(scores.forecast_scores(df, "name", "day"), expected)


def test_high_cardinality_features_are_encoded_as_sparse_vectors(table):
    df = table(
        "id int, `zip.code` string, flat string, age double",
        *((i, f"z{i % 250:03}" if i else None, "x", i % 7 or None) for i in range(500)),
    ).withColumn("odd", F.col("id") % 2)
    for feature_cols in (["zip.code"], ["zip.code", "flat", "age"]):
        encoding = Encoding.fit(df, feature_cols)
        encoded_df = encoding.with_model_vector(df, "vector")
        assert encoding.size == 249 + (
            "age" in feature_cols
        ) and encoded_df.columns == [*df.columns, "vector"]
        for sparse, dense in (
            encoding.with_array(encoded_df, "array", fill=True)
            .select("vector", "array")
            .collect()
        ):
            assert len(sparse.indices) <= 2 and sparse.toArray().tolist() == dense
    model_spec = models.ModelSpec("naive_bayes")
    (model,) = models.train(
        df, models.Problem(feature_cols, "odd", [0, 1], encoding), [model_spec]
    )
    assert model.predict(df).where("id % 250 > 0 and predicted != odd").isEmpty()
