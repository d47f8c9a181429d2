"""Index categorical levels in a lookup table that is joined to the data and never collected to the driver."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.names import named
from ledgerline.functions.values import string_array_literal
from ledgerline.operators.ordering import with_position
from ledgerline.operators.schemas import union_all
from ledgerline.sources import files
from ledgerline.sources.tables import create_dataframe

LEVEL_SCHEMA = "feature_no int, level string, records bigint, level_no bigint"
# Broadcast lookup tables up to this size. Row size is estimated as the string length plus a fixed overhead.
BROADCAST_BYTES = 32 << 20
ROW_BYTES = 64
# For larger tables, broadcast only the levels that account for at least 1 / COMMON_LEVELS of all values.
COMMON_LEVELS = 100_000


@dataclass(frozen=True)
class Levels:
    """Lookup table of each feature's distinct values as strings, with a 0-based ``level_no`` and a ``records`` count.

    ``counts`` holds the number of levels per feature, in ``feature_no`` order. Null is not treated as a level.
    """

    table: DataFrame
    counts: dict[str, int]
    n_values: int
    n_bytes: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Levels":
        """Index each feature's levels in binary sort order."""
        empty_df = create_dataframe(df.sparkSession, [], LEVEL_SCHEMA)
        return cls(empty_df, dict.fromkeys(features, 0), 0, 0).extended(df)

    def extended(self, df: DataFrame) -> "Levels":
        """Return the lookup table updated incrementally, with new levels appended in binary sort order.

        Earlier records are not needed, and existing levels keep their indices, so previously encoded data stays valid.
        Levels are counted in one pass and indexed by a range-partitioned sort. Only one row per feature is collected.
        """
        features = list(self.counts)
        if not features:
            return self
        string_values = F.array(*(named(name).cast("string") for name in features))
        exploded_df = df.select(
            F.posexplode(string_values).alias("feature_no", "level"),
            F.lit(1).alias("records"),
        ).dropna()
        by_level = union_all([self.table, exploded_df]).groupBy("feature_no", "level")
        counts_df = by_level.agg(
            F.sum("records").alias("records"), F.max("level_no").alias("level_no")
        )
        indexed_df = with_position(
            counts_df, ["feature_no", F.asc_nulls_last("level_no"), "level"], "level_no"
        )
        agg_exprs = (
            F.count("*"),
            F.min("level_no"),
            F.sum("records"),
            F.sum(F.octet_length("level") + ROW_BYTES),
        )
        stats = {
            row[0]: row[1:]
            for row in indexed_df.groupBy("feature_no").agg(*agg_exprs).collect()
        }
        counts, offsets, n_values, n_bytes = zip(
            *(stats.get(index, (0,) * 4) for index in range(len(features)))
        )
        levels_df = indexed_df.withColumn(
            "level_no", F.col("level_no") - F.lit(list(offsets))[F.col("feature_no")]
        )
        return Levels(
            levels_df, dict(zip(features, counts)), sum(n_values), sum(n_bytes)
        )

    def listed(self, since: "Levels | None" = None) -> DataFrame:
        """Return the levels by ``feature`` name, with ``is_new`` flagging those added after the ``since`` snapshot."""
        feature_no = F.col("feature_no")
        n_known = F.lit(list(since.counts.values()))[feature_no] if since else F.lit(0)
        feature = string_array_literal(self.counts)[feature_no]
        is_new = F.col("level_no") >= n_known
        return self.table.select(
            feature.alias("feature"),
            "level",
            "level_no",
            "records",
            is_new.alias("is_new"),
        )

    def look_up(self, df: DataFrame, name: str) -> DataFrame:
        """Add an array column with each feature's ``level_no``. Null and unseen values map to null."""
        lookup_df = self.table.select(
            _key(F.col("feature_no"), F.col("level")).alias("_key"),
            "level_no",
            "records",
        )
        level_cols = [f"_level_{index}" for index in range(len(self.counts))]
        joined_df = df
        for feature_no, (feature, level_col) in enumerate(zip(self.counts, level_cols)):
            keyed_df = joined_df.withColumn(
                "_key", _key(F.lit(feature_no), named(feature).cast("string"))
            )
            if self.n_bytes <= BROADCAST_BYTES:
                joined_df = keyed_df.join(
                    F.broadcast(
                        lookup_df.selectExpr("_key", f"level_no AS {level_col}")
                    ),
                    "_key",
                    "left",
                )
            else:
                joined_df = self._join_large(keyed_df, lookup_df, level_col)
        return joined_df.select(
            *map(named, df.columns), F.array(*level_cols).cast("array<int>").alias(name)
        )

    def save(self, folder: str) -> None:
        self.table.write.parquet(f"{folder}/table")
        sizes = {
            "counts": self.counts,
            "n_values": self.n_values,
            "n_bytes": self.n_bytes,
        }
        files.write_json(self.table.sparkSession, f"{folder}/sizes.json", sizes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Levels":
        levels_df = spark.read.schema(LEVEL_SCHEMA).parquet(f"{folder}/table")
        return cls(levels_df, **files.read_json(spark, f"{folder}/sizes.json"))

    def _join_large(
        self, keyed_df: DataFrame, lookup_df: DataFrame, number: str
    ) -> DataFrame:
        """Look up common levels with a broadcast join on their digest, and rare levels with a shuffle join.

        Rows that are null or already matched get an evenly distributed placeholder key to avoid skew in the shuffle.
        """
        digest = F.unhex(F.sha2("_key", 256)).alias("_digest")
        is_common = F.col("records") >= self.n_values / COMMON_LEVELS
        common_df = lookup_df.filter(is_common).select(
            digest, F.col("level_no").alias("_common")
        )
        rare_df = lookup_df.filter(~is_common).select(
            F.col("_key").alias("_sought"), F.col("level_no").alias("_rare")
        )
        placeholder_key = F.spark_partition_id().cast("string")
        join_key = F.when(
            F.isnull("_common") & F.isnotnull("_key"), F.col("_key")
        ).otherwise(placeholder_key)
        probe_df = (
            keyed_df.select("*", digest)
            .join(F.broadcast(common_df), "_digest", "left")
            .withColumn("_sought", join_key)
        )
        joined_df = probe_df.join(rare_df, "_sought", "left")
        return joined_df.select(
            *map(named, keyed_df.columns), F.coalesce("_common", "_rare").alias(number)
        )


def _key(feature_no: Column, level: Column) -> Column:
    """Build a composite join key from feature and level, so that all features can share one broadcast."""
    return F.concat(feature_no.cast("string"), F.lit(":"), level)
