"""ML queries over the standard tables: patient records, stock bars, embeddings, card sales and trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import finite
from ledgerline.learning import (
    features,
    models,
    sampling,
    scores,
    selection,
    series,
    trading,
)
from ledgerline.learning.clusters import quantise, select_valid_vectors
from ledgerline.learning.features import Encoding
from ledgerline.learning.halving import search_hyperparameters
from ledgerline.learning.knapsack import solve_knapsack
from ledgerline.learning.levels import Levels
from ledgerline.learning.models import Problem, ModelSpec
from ledgerline.learning.running_clusters import OnlineKMeans
from ledgerline.markets import stocks
from ledgerline.operators.schemas import union_all
from ledgerline.operators.totals import with_totals
from ledgerline.session import run_concurrently, materialise, new_work_folder
from ledgerline.sources.tables import (
    create_dataframe,
    load_table,
    create_scratch_warehouse,
)

KEY = "record_id"
OUTCOME_LABEL = "death_event"
COST_LABEL = "care_cost"
TEXT_FEATURES = ["clinic", "sex", "chest_pain"]
NUMERIC_FEATURES = [
    "age",
    "anaemia",
    "diabetes",
    "high_blood_pressure",
    "smoking",
    "creatinine_phosphokinase",
    "ejection_fraction",
    "platelets",
    "serum_creatinine",
    "blood_urea",
    "serum_sodium",
    "followup_days",
]
FEATURES = TEXT_FEATURES + NUMERIC_FEATURES
SALE_CATEGORIES = ["athlete", "card_set", "serial_no", "buyer_name", "seller_name"]
TRIP_CATEGORIES = ["rider_id", "vehicle_id", "city", "status"]

LEAST_SQUARES_SPEC = ModelSpec(
    "linear_regression", {"regParam": 0.0, "maxIter": 1000, "tol": 1e-14}
)
RANDOM_FOREST_SPEC = ModelSpec(
    "random_forest", {"numTrees": 20, "maxDepth": 7, "featureSubsetStrategy": "0.5"}
)
SCORING_MODEL_SPEC = ModelSpec("logistic_regression", {"regParam": 0.001})
PARAM_GRID = {
    "logistic_regression": {
        "regParam": [0.0001, 0.001, 0.01, 0.1],
        "elasticNetParam": [0.0, 1.0],
        "maxIter": [30],
    },
    "decision_tree": {"maxDepth": [3, 5, 8], "minInstancesPerNode": [5, 25]},
    "random_forest": {
        "numTrees": [10, 20],
        "maxDepth": [5, 7],
        "featureSubsetStrategy": ["0.5"],
    },
}
VECTOR_BATCHES = 7
PASS_SECONDS = 3600
MIN_SERIES_POINTS = 180


def infer_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each patient column is categorical and how it would be modelled."""
    return features.feature_roles(_load_patients(spark, data_dir).drop(KEY))


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric patient features with the column mean, and flag records that were already complete."""
    records = _load_patients(spark, data_dir).select(KEY, *FEATURES)
    return features.impute(
        records.withColumn("is_complete", features.is_complete(records, FEATURES)),
        FEATURES,
    )


def encode_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode patient records as feature vectors, save the encoding, and inverse-transform the age feature."""
    records = _load_patients(spark, data_dir)
    encoding = Encoding.fit(records, FEATURES)
    encoding.save(spark, f"{new_work_folder(spark, 'models')}/encoding")
    vectors = encoding.with_array(records, "features").select(KEY, "features")
    return vectors.withColumn(
        "age_restored", encoding.restore("age", F.col("features"))
    )


def encode_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a one-hot encoding of the sale categories, and return each sale's active indicators."""
    sales = load_table(spark, data_dir, "card_trades")
    encoding_dir = f"{new_work_folder(spark, 'models')}/encoding"
    Encoding.fit(sales, SALE_CATEGORIES).save(spark, encoding_dir)
    encoding = Encoding.load(spark, encoding_dir)
    return encoding.with_ones(sales, "ones").select(
        "scrape_seq", F.lit(encoding.size).alias("indicators"), "ones"
    )


def extend_level_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the trip replica's categorical levels, then add levels from new trips without changing existing indices."""
    replica = load_table(spark, data_dir, "trips_replica")
    model_dir = new_work_folder(spark, "models")
    Levels.fit(replica, TRIP_CATEGORIES).save(f"{model_dir}/levels")
    saved_levels = Levels.load(spark, f"{model_dir}/levels")
    extended_levels = saved_levels.extended(
        load_table(spark, data_dir, "trips").join(
            replica.select("id").distinct(), "id", "anti"
        )
    )
    extended_levels.save(f"{model_dir}/extended_levels")
    return extended_levels.listed(since=saved_levels)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient record to the test split with probability 0.2, and otherwise to the training split."""
    return sampling.with_split(
        _load_patients(spark, data_dir).select(KEY, OUTCOME_LABEL), KEY
    )


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample patient records to balance the outcome classes, store them, and return each record's copy count."""
    counts_df = sampling.with_oversampling_counts(
        _load_patients(spark, data_dir), OUTCOME_LABEL, KEY
    )
    with create_scratch_warehouse(spark).transaction() as txn:
        txn.replace("balanced_records", sampling.balanced_records(counts_df))
    return counts_df.select(KEY, OUTCOME_LABEL, "copies", "class_records", "class_rows")


def drop_collinear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the patient records without collinear features, and report why each feature was kept or dropped."""
    records = _load_patients(spark, data_dir)
    decisions = features.check_collinearity(records, NUMERIC_FEATURES, OUTCOME_LABEL)
    with create_scratch_warehouse(spark).transaction() as txn:
        txn.replace(
            "reduced_records",
            records.drop(
                *(decision.feature for decision in decisions if not decision.kept)
            ),
        )
    return create_dataframe(spark, decisions, features.FEATURE_DECISION_SCHEMA)


def supervised_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 60-day sliding windows per symbol with the next close as target, holding out the latest 20% of closes."""
    return series.build_supervised_windows(
        stocks.closing_series(load_table(spark, data_dir, "stock_bars"))
    )


def ohlc_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled six-day OHLCV window starting at each bar, as an observation for a trading model."""
    return series.build_scaled_windows(
        stocks.complete_bars(load_table(spark, data_dir, "stock_bars"))
    )


def forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the naive previous-close forecast on direction and relative error, as a baseline for other forecasters."""
    return scores.forecast_scores(
        _naive_forecasts(spark, data_dir), "symbol", "bar_date"
    ).drop("correlation")


def regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per symbol for the naive previous-close forecast."""
    metrics = scores.regression_metrics(F.col("actual"), F.col("predicted"))
    return scores.aggregate_metrics(
        _naive_forecasts(spark, data_dir), ["symbol"], metrics
    )


def automl_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and save the best outcome classifier, and return its predictions with the holdout F1."""
    predictions = _select_and_predict(
        _load_patients_with_outcome(spark, data_dir), OUTCOME_LABEL
    )
    output_df = predictions.select(
        KEY, "actual", "split", "predicted", "score", "model_name"
    )
    return with_totals(
        output_df, holdout_f1=scores.f1_score(*_holdout_columns("actual", "predicted"))
    )


def automl_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and save the best care cost regressor, and return its predictions with the holdout MSE and R-squared."""
    predictions = _select_and_predict(
        _load_labelled_patients(spark, data_dir, COST_LABEL), COST_LABEL
    )
    output_df = predictions.select(KEY, "actual", "split", "predicted", "model_name")
    holdout = _holdout_columns("actual", "predicted")
    return with_totals(
        output_df,
        holdout_mse=scores.mean_squared_error(*holdout),
        holdout_r2=scores.r_squared(*holdout),
    )


def tune_and_bag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate outcome classifiers, save a bagged ensemble of the best, and return all prediction scores."""
    records = sampling.with_split(_load_patients_with_outcome(spark, data_dir), KEY)
    bagging = selection.tune_and_bag(
        _filter_split(records, "train"), FEATURES, OUTCOME_LABEL, KEY
    )
    bagging.ensemble.save(
        spark, f"{new_work_folder(spark, 'models')}/bagged_{OUTCOME_LABEL}"
    )
    with create_scratch_warehouse(spark).transaction() as txn:
        txn.replace("fold_results", bagging.fold_results)
    out_of_fold_scores = bagging.answers.select(
        KEY, "fold_no", F.col("answers.score").alias("fold_scores")
    )
    score = F.aggregate("answers.score", F.lit(0.0), lambda acc, x: acc + x) / len(
        bagging.members
    )
    return (
        models.with_predictions(bagging.members, records)
        .join(out_of_fold_scores, KEY, "left")
        .select(
            KEY,
            F.col(OUTCOME_LABEL).alias("actual"),
            "split",
            "fold_no",
            "fold_scores",
            F.lit(bagging.winner_no).alias("winner_no"),
            F.col("answers.score").alias("member_scores"),
            score.alias("score"),
            (score > 0.5).cast("int").alias("predicted"),
        )
    )


def search_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search 18 classifier configurations by successive halving, save the best model, and return all trials."""
    search = search_hyperparameters(
        _load_patients_with_outcome(spark, data_dir),
        FEATURES,
        OUTCOME_LABEL,
        KEY,
        PARAM_GRID,
    )
    search.winner.save(
        spark, f"{new_work_folder(spark, 'models')}/searched_{OUTCOME_LABEL}"
    )
    with create_scratch_warehouse(spark).transaction() as txn:
        return txn.replace("trials", search.trials)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank five types of outcome classifier, trained on class-balanced data and evaluated on the same holdout."""
    records = sampling.with_split(_load_patients_with_outcome(spark, data_dir), KEY)
    ranking = selection.rank_classifiers(
        _filter_split(records, "train"),
        _filter_split(records, "test"),
        FEATURES,
        OUTCOME_LABEL,
        KEY,
    )
    labelled_count = F.lit(records.count()).cast("bigint").alias("labelled_records")
    return ranking.select("model_name", labelled_count, *ranking.columns[1:])


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a least-squares model, and predict the care cost for every complete record."""
    records = features.impute(
        _load_patients(spark, data_dir), FEATURES, "drop"
    ).withColumn(COST_LABEL, finite(F.col(COST_LABEL)))
    train_df = records.dropna(subset=COST_LABEL)
    (model,) = models.train(
        train_df,
        Problem(FEATURES, COST_LABEL, None, Encoding.fit(train_df, FEATURES)),
        [LEAST_SQUARES_SPEC],
    )
    model.save(
        spark,
        models.get_model_path(
            new_work_folder(spark, "models"), COST_LABEL, FEATURES, LEAST_SQUARES_SPEC
        ),
    )
    predictions = materialise(
        model.predict(records).select(
            KEY, F.col(COST_LABEL).alias("actual"), "predicted"
        )
    )
    return with_totals(
        predictions, train_r2=scores.r_squared(F.col("actual"), F.col("predicted"))
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save random forests for outcome and cost, inferring classification or regression from each label."""
    model_dir = new_work_folder(spark, "models")

    def train_and_predict(label: str) -> DataFrame:
        records = sampling.with_split(
            _load_labelled_patients(spark, data_dir, label), KEY
        )
        train_df = _filter_split(records, "train")
        classes = models.get_label_classes(records, label, features.FOREST_CLASS_LIMIT)
        (model,) = models.train(
            train_df,
            Problem(FEATURES, label, classes, Encoding.fit(train_df, FEATURES)),
            [RANDOM_FOREST_SPEC],
        )
        model.save(
            spark, models.get_model_path(model_dir, label, FEATURES, RANDOM_FOREST_SPEC)
        )
        metadata_cols = [
            F.lit(label).alias("label_name"),
            KEY,
            F.lit(model.problem.task).alias("task"),
        ]
        return model.predict(records).select(
            *metadata_cols, F.col(label).alias("actual"), "split", "predicted"
        )

    return union_all(
        run_concurrently(spark, train_and_predict, [OUTCOME_LABEL, COST_LABEL])
    )


def predict_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every patient record with the saved outcome model, training it first if it does not exist."""
    records = _load_patients(spark, data_dir)
    model_path = models.get_model_path(
        new_work_folder(spark, "models"), OUTCOME_LABEL, FEATURES, SCORING_MODEL_SPEC
    )

    def train_model() -> models.Model:
        train_df = _load_patients_with_outcome(spark, data_dir)
        return models.train(
            train_df,
            Problem(FEATURES, OUTCOME_LABEL, [0, 1], Encoding.fit(train_df, FEATURES)),
            [SCORING_MODEL_SPEC],
        )[0]

    models.load_or_train(spark, model_path, train_model)
    saved_model = models.load_or_train(spark, model_path, train_model)
    predictions = models.validate_and_predict(
        saved_model, records, carried=[KEY, OUTCOME_LABEL, COST_LABEL]
    )
    with create_scratch_warehouse(spark).transaction() as txn:
        return txn.append(
            "predictions", predictions.select(KEY, OUTCOME_LABEL, "score", "predicted")
        )


def kmeans_quantise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise the embeddings by assigning each to the nearest of 16 k-means centres."""
    return quantise(load_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def update_clusters_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update 16 stored centres over seven embedding batches, and return each vector's initial and current cluster."""
    valid_df = select_valid_vectors(
        load_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    batched_df = valid_df.withColumn(
        "batch_no", F.pmod("vec_id", F.lit(VECTOR_BATCHES))
    )
    batch_dir = new_work_folder(spark, "vector-batches")
    batched_df.write.partitionBy("batch_no").parquet(batch_dir)
    batches = spark.read.schema(batched_df.schema).parquet(batch_dir)
    kmeans = OnlineKMeans(create_scratch_warehouse(spark), "embeddings", "vec_id")
    for batch_no in range(VECTOR_BATCHES):
        kmeans.take_in(batches.filter(F.col("batch_no") == batch_no), batch_no)
    initial_assignments = kmeans.arrivals().withColumn(
        "batch_no", F.col("batch_no").cast("int")
    )
    return initial_assignments.join(kmeans.assign(batches), "vec_id")


def forecast_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a next-close forecaster, store its metrics, and return its forecasts for the test split."""
    closes = stocks.closing_series(load_table(spark, data_dir, "stock_bars"))
    examples = materialise(
        series.build_supervised_windows(closes, min_points=MIN_SERIES_POINTS)
    )
    if examples.isEmpty():
        predictions = examples.withColumn("predicted", F.lit(None).cast("double"))
    else:
        forecaster = series.Forecaster.fit(_filter_split(examples, "train"))
        forecaster.save(spark, f"{new_work_folder(spark, 'models')}/next_close")
        predictions = forecaster.predict(_filter_split(examples, "test"))
    observed_cols = [
        F.col("target").alias("actual"),
        F.element_at("inputs", -1).alias("previous_close"),
    ]
    with create_scratch_warehouse(spark).transaction() as txn:
        forecasts = txn.replace(
            "forecasts",
            predictions.select("symbol", "bar_date", *observed_cols, "predicted"),
        )
        txn.replace(
            "forecast_scores", scores.forecast_scores(forecasts, "symbol", "bar_date")
        )
    return forecasts


def backtest_trading_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a trading policy, backtest it on each symbol's latest 20% of days, and store the account results."""
    trading_days = materialise(
        trading.prepare_trading_days(
            stocks.complete_bars(load_table(spark, data_dir, "stock_bars"))
        )
    )
    policy = trading.Policy.load_or_fit(
        spark, f"{new_work_folder(spark, 'models')}/trading_policy.json", trading_days
    )
    with create_scratch_warehouse(spark).transaction() as txn:
        trades = txn.replace("trades", trading.backtest(trading_days, policy))
        txn.replace("account_results", trading.account_results(trades))
    return trades.drop("shares_bought")


def knapsack_per_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rider, select the trips that maximise the total fare covered by a one-hour pass."""
    trips = load_table(spark, data_dir, "trips").withColumn(
        "cents", F.col("fare") * 100
    )
    return solve_knapsack(
        trips, "rider_id", "id", "duration_s", "cents", PASS_SECONDS
    ).select(
        "rider_id",
        "item_count",
        (F.col("best_value").cast("decimal(20,0)") / 100)
        .cast("decimal(20,2)")
        .alias("best_fare"),
        F.col("chosen").alias("chosen_ids"),
        F.col("used").cast("int").alias("used_s"),
    )


def _load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "patient_records")


def _load_patients_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_patients(spark, data_dir).filter(F.col(OUTCOME_LABEL).isin(0, 1))


def _load_labelled_patients(
    spark: SparkSession, data_dir: str, label: str
) -> DataFrame:
    return (
        _load_patients(spark, data_dir)
        .withColumn(label, finite(F.col(label)))
        .dropna(subset=label)
    )


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split") == split)


def _holdout_columns(*columns: str) -> list:
    return [F.when(F.col("split") == "test", F.col(name)) for name in columns]


def _naive_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    price_changes = stocks.closing_price_changes(
        load_table(spark, data_dir, "stock_bars")
    )
    return price_changes.withColumnsRenamed(
        {"close": "actual", "previous_close": "predicted"}
    )


def _select_and_predict(labelled_df: DataFrame, label: str) -> DataFrame:
    spark = labelled_df.sparkSession
    records = sampling.with_split(labelled_df, KEY)
    best_model, leaderboard = selection.select_model(
        _filter_split(records, "train"), FEATURES, label, KEY
    )
    best_model.save(spark, f"{new_work_folder(spark, 'models')}/best_{label}")
    predictions = (
        best_model.predict(records).drop(*FEATURES).withColumnRenamed(label, "actual")
    )
    with create_scratch_warehouse(spark).transaction() as txn:
        txn.replace("leaderboard", leaderboard)
        return txn.replace(
            "predictions", predictions.withColumn("model_name", F.lit(best_model.name))
        )
