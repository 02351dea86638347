"""Centroid comparison, relabelling and members, on small tables with expected values."""

from __future__ import annotations

import os

from rankmeans.operators import compare
from rankmeans.plans import seed_steps


def test_scalar_centroids_match_as_pairs_of_equal_values(spark):
    table = lambda *values: spark.createDataFrame([(v,) for v in values], "centroid double")
    row = lambda new, old: tuple(compare.match_centroids_scalar(new, old).first())
    assert row(table(3.0, 1.0, 2.0), table(1.0, 2.0, 3.0)) == (3, 3, 3, True)
    assert row(table(1.0, 2.5), table(1.0, 2.0, 3.0)) == (3, 2, 1, False)
    assert row(table(1.0, 1.0), table(1.0, 1.0)) == (2, 2, 4, False)


def test_vector_centroids_match_by_cluster(spark):
    table = lambda *rows: spark.createDataFrame(rows, "cluster_id int, centroid array<double>")
    got = compare.match_centroids_vector(table((0, [1.0, 2.0]), (1, [5.0, 5.5]), (3, [0.0, 0.0])), table((0, [1.0, 2.0]), (1, [5.0, 5.0]), (2, [9.0, 9.0])))
    assert sorted(map(tuple, got.collect())) == [
        (0, True, True, True, 0.0), (1, True, True, False, 0.5), (2, True, False, False, None), (3, False, True, False, None),
    ]


def test_members_move_to_the_nearest_centroid_and_ties_to_the_highest(spark):
    members = spark.createDataFrame([(0, 1.0, 1.0), (0, 9.0, 9.0), (1, 5.0, 5.0)], "old_cluster_id int, a double, b double")
    got = compare.reassign_members(members, ["a", "b"], [(0, [0.0, 0.0]), (1, [10.0, 10.0])])
    assert sorted((r["a"], r["old_cluster_id"], r["new_cluster_id"]) for r in got.collect()) == [(1.0, 0, 0), (5.0, 1, 1), (9.0, 0, 1)]


def _review_lines(spark, folder: str) -> None:
    """Made-up review lines in which only the fourth number differs."""
    rows = [(1, i, 4101, f"0.5,0.5,2,{hours},3,0,0,0,0", "2026-03-01 00:00:00") for i, hours in enumerate((100, 110, 120, 200, 210, 220, 300))]
    df = spark.createDataFrame(rows, "batch_id long, line_no long, unit_id long, value string, arrived_at string")
    df.withColumn("arrived_at", df.arrived_at.cast("timestamp")).coalesce(1).write.parquet(os.path.join(folder, "hr_lines.parquet"))


def test_distances_to_seeds_and_second_assignment(spark, scratch):
    _review_lines(spark, scratch)
    # Seven points in sections of two: seeds at ranks 1, 3 and 5.
    far = {(r["line_no"], r["cluster_id"]): r["distance"] for r in seed_steps.centroid_distances(spark, scratch).collect()}
    assert len(far) == 21
    assert (far[0, 0], far[0, 1], far[6, 2], far[3, 1]) == (10.0, 100.0, 80.0, 0.0)
    moved = {r["line_no"]: (r["old_cluster_id"], r["new_cluster_id"]) for r in seed_steps.reassign_rows(spark, scratch).collect()}
    # Hours 110, 200 and 220 win (100, 110, 120), (200) and (210, 220, 300); 210 ties and goes to the higher one, then returns.
    assert moved == {0: (0, 0), 1: (0, 0), 2: (0, 0), 3: (1, 1), 4: (2, 1), 5: (2, 1), 6: (2, 2)}
