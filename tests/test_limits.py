"""Round limits, ties and typed text at their edges."""

from __future__ import annotations

import pytest

from graphloom.operators import clustering, pagerank

EDGES = "src long, dst long, weight double"


def test_ranks_equal_up_to_rounding_tie_to_lower_ids(spark):
    ranks = [(i, sum([0.1] * 10)) for i in range(5)] + [(i, 1.0) for i in range(10, 15)] + [(99, 2.0)]
    top = pagerank.top_ranked(spark.createDataFrame(ranks, "id long, rank double"), 4).collect()
    assert sorted(r.id for r in top) == [0, 1, 2, 99]


@pytest.mark.parametrize("block", [50_000, 2])
def test_points_with_one_id_and_other_places_stay_apart(spark, monkeypatch, block):
    monkeypatch.setattr(clustering, "CENTROIDS_PER_BLOCK", block)
    points = spark.createDataFrame([(1, 0.0, 0.0), (1, 9.0, 9.0), (1, 9.0, 9.0)], "point_id long, x double, y double")
    centroids = spark.createDataFrame([(i, i * 3.0, i * 3.0) for i in range(4)], "centroid_id int, x double, y double")
    assert sorted(r.centroid_id for r in clustering.assign(points, centroids).collect()) == [0, 3, 3]
    nearest = [r.distances[0].centroid_id for r in clustering.centroid_distances(points, centroids).collect()]
    assert sorted(nearest) == [0, 3, 3]
