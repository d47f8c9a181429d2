import numpy as np
import pytest

from ledgerline.learning import queries
from ledgerline.learning.running_clusters import OnlineKMeans
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    rows,
    crash_before_commit,
    read_stored_rows,
    values,
)

VECTORS_SCHEMA = "id long, vector array<double>"


def compute_squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def test_online_kmeans_matches_numpy_with_loss_close_to_full_kmeans(spark, data_dir):
    embeddings = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_stored_rows(data_dir, "embeddings")
    )
    ids, points = map(np.array, zip(*embeddings))
    centroids = points[ids % 7 == 0][:16].copy()
    initial_labels = np.full(len(ids), -1)
    for batch_id in range(7):
        initial_labels[ids % 7 == batch_id] = compute_squared_distances(
            points[ids % 7 == batch_id], centroids
        ).argmin(axis=1)
        centroids = np.array(
            [
                points[initial_labels == cluster_id].mean(axis=0)
                for cluster_id in range(16)
            ]
        )
    final_distances = compute_squared_distances(points, centroids)
    final_labels = final_distances.argmin(axis=1)
    expected = zip(
        ids,
        ids % 7,
        initial_labels,
        final_labels,
        centroids[final_labels].tolist(),
        final_distances.min(axis=1),
    )
    assert_same_rows(queries.update_clusters_by_batch(spark, data_dir), expected)
    assert final_distances.min(axis=1).sum() < 1.05 * sum(
        values(queries.kmeans_quantise(spark, data_dir), "squared_distance")
    )


def test_training_resumes_after_crash_and_ignores_replayed_batch(
    warehouse, table, monkeypatch
):
    def load_model():
        return OnlineKMeans(warehouse, "c", "id", clusters=3)

    load_model().take_in(table(VECTORS_SCHEMA), 0)
    load_model().take_in(table(VECTORS_SCHEMA, (3, [0.0]), (1, [10.0]), (2, [10.0])), 1)
    batch_df = table(VECTORS_SCHEMA, (4, [5.0]), (5, [15.0]))
    crash_before_commit(monkeypatch)
    with pytest.raises(SimulatedCrash):
        load_model().take_in(batch_df, 2)
    for _ in range(2):
        load_model().take_in(batch_df, 2)
    assert rows(warehouse.read("c_centres")) == [
        (0, 4, [40.0], [10.0]),
        (1, 1, [0.0], [0.0]),
    ]
    assert rows(load_model().losses()) == [(0, 0, 0), (1, 3, 0), (2, 2, 50)]
    assert rows(load_model().arrivals()) == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 1, 1),
        (4, 2, 0),
        (5, 2, 0),
    ]
    assert rows(load_model().assign(table(VECTORS_SCHEMA, (9, [3.0])))) == [
        (9, 1, [0.0], 9)
    ]


def test_untrained_model_cannot_assign_vectors(warehouse, table):
    model = OnlineKMeans(warehouse, "c", "id")
    assert rows(model.assign(table(VECTORS_SCHEMA))) == []
    with pytest.raises(LookupError):
        model.assign(table(VECTORS_SCHEMA, (1, [1.0])))
