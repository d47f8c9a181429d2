"""Mini-batch k-means (Sculley, 2010) with cluster centres persisted in a warehouse."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.learning.clusters import (
    DEFAULT_NUM_CLUSTERS,
    nearest,
    assign_nearest_centres,
)
from ledgerline.session import cached
from ledgerline.sources.tables import create_dataframe
from ledgerline.sources.warehouse import Snapshot, Transaction, Warehouse
from ledgerline.streaming.consumer import Consumer

CENTRE_SCHEMA = (
    "cluster_no int, members bigint, total array<double>, centre array<double>"
)
LOSS_SCHEMA = "batch_no bigint, vectors bigint, squared_distance double"


@dataclass(frozen=True)
class OnlineKMeans:
    """Incremental k-means in which each centre is the running mean of all vectors assigned to it.

    Each batch needs the ``key`` column and a fixed-length ``vector`` of finite doubles (see ``select_valid_vectors``).
    Updates need only each cluster's count and sum, so earlier batches are never reread and only ``clusters`` rows are
    collected. ``<name>_centres``, ``<name>_arrivals`` and ``<name>_losses`` are updated in a single commit.
    """

    warehouse: Warehouse
    name: str
    key: str
    clusters: int = DEFAULT_NUM_CLUSTERS

    def take_in(self, batch_df: DataFrame, batch_no: int) -> None:
        """Update the centres with one batch. If ``batch_no`` has not increased, the batch is skipped as a replay.

        Can be used as a streaming ``foreachBatch`` callback.
        """
        consumer = Consumer(
            self.warehouse,
            f"clusters_{self.name}",
            partial(self._apply, batch_no=batch_no),
        )
        consumer.process(batch_df.select(self.key, "vector"), batch_no)

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return the ``cluster_no``, ``centre`` and ``squared_distance`` of each vector's nearest current centre."""
        centres = [centre for *_, centre in self._saved(self.warehouse.snapshot())]
        if not centres and not vectors.isEmpty():
            raise LookupError(f"{self.name!r} has not taken in any vector yet")
        return assign_nearest_centres(vectors, self.key, np.array(centres or [[0.0]]))

    def arrivals(self) -> DataFrame:
        """Return each key's ``batch_no`` and ``arrival_cluster``, its nearest cluster before that batch's update."""
        return self.warehouse.read(f"{self.name}_arrivals")

    def losses(self) -> DataFrame:
        """Return each batch's ``vectors`` count and total pre-update ``squared_distance``. Rising loss indicates drift."""
        return self.warehouse.read(f"{self.name}_losses")

    def _saved(self, snapshot: Snapshot) -> list[tuple]:
        table_name = f"{self.name}_centres"
        return (
            sorted(snapshot.read(table_name).collect())
            if snapshot.has(table_name)
            else []
        )

    def _first_centres(self, batch_df: DataFrame) -> list[tuple]:
        """Initialise up to ``clusters`` centres from the first distinct vectors in key order."""
        distinct_df = (
            batch_df.groupBy("vector")
            .agg(F.min(self.key).alias("first"))
            .orderBy("first", "vector")
        )
        vectors = [vector for vector, _ in distinct_df.take(self.clusters)]
        return [
            (cluster_no, 0, [0.0] * len(vector), vector)
            for cluster_no, vector in enumerate(vectors)
        ]

    def _apply(self, txn: Transaction, batch_df: DataFrame, batch_no: int) -> None:
        centres = self._saved(txn) or self._first_centres(batch_df)
        centre_matrix = np.array([centre for *_, centre in centres] or [[0.0]])
        nearest_df = batch_df.withColumn(
            "nearest", nearest(F.col("vector"), centre_matrix)
        )
        with cached(nearest_df.select(self.key, "vector", "nearest.*")) as assignments:
            vector_sum = vector_to_array(
                Summarizer.sum(array_to_vector(F.col("vector")))
            )
            cluster_stats = (
                assignments.groupBy("cluster_no")
                .agg(F.count("*"), vector_sum, F.sum("squared_distance"))
                .collect()
            )
            for cluster_no, batch_count, batch_sum, _ in cluster_stats:
                member_count, vector_sum = centres[cluster_no][1] + batch_count, np.add(
                    centres[cluster_no][2], batch_sum
                )
                centres[cluster_no] = (
                    cluster_no,
                    member_count,
                    vector_sum.tolist(),
                    (vector_sum / member_count).tolist(),
                )
            loss_row = (
                batch_no,
                sum(row[1] for row in cluster_stats),
                sum(row[3] for row in sorted(cluster_stats)),
            )
            cluster_no = F.lit(batch_no).cast("bigint").alias("batch_no")
            outputs = {
                "arrivals": assignments.select(
                    self.key, cluster_no, F.col("cluster_no").alias("arrival_cluster")
                ),
                "losses": create_dataframe(txn.spark, [loss_row], LOSS_SCHEMA),
            }
            txn.append_each(
                {f"{self.name}_{suffix}": df for suffix, df in outputs.items()}
            )
        txn.replace(
            f"{self.name}_centres",
            create_dataframe(txn.spark, centres, CENTRE_SCHEMA).coalesce(1),
        )
