"""Outlier and error reports of the vector job against plain pandas over the same labelled points."""

from __future__ import annotations

import math

from rankmeans.plans import line_jobs


def test_topk_and_inertia_agree_with_pandas(spark, small_dir):
    labelled = line_jobs._vector_labels(spark, small_dir).select("cluster_id", "batch_id", "line_no", "distance").toPandas()
    top = line_jobs.farthest_members_topk(spark, small_dir).toPandas()
    for cid, grp in labelled.groupby("cluster_id"):
        want = grp.sort_values(["distance", "batch_id", "line_no"], ascending=[False, True, True]).head(10)
        got = top[top.cluster_id == cid].sort_values("pos")
        assert list(got.pos) == list(range(1, len(want) + 1))
        assert list(zip(got.batch_id, got.line_no)) == list(zip(want.batch_id, want.line_no))
    inertia = {r["cluster_id"]: r for r in line_jobs.cluster_inertia(spark, small_dir).collect()}
    for cid, grp in labelled.groupby("cluster_id"):
        r = inertia[cid]
        assert r["n_members"] == len(grp)
        assert math.isclose(r["sse"], float((grp.distance**2).sum()), rel_tol=1e-9)
        assert math.isclose(r["max_distance"], float(grp.distance.max()), rel_tol=1e-12)
        assert math.isclose(r["mean_distance"], float(grp.distance.mean()), rel_tol=1e-9)


def test_approx_quartiles_within_stated_error(spark, small_dir):
    import numpy as np

    from rankmeans.plans.common import deduped_lines
    from rankmeans.sources import lines as L

    lines = deduped_lines(spark, small_dir)
    res = line_jobs.run_one_column(spark, lines, None)
    labelled = res.label(L.column_points(lines, 1), ["x"]).select("cluster_id", "x").toPandas()
    got = {r["cluster_id"]: r for r in line_jobs.approx_cluster_medians(spark, small_dir).collect()}
    for cid, grp in labelled.groupby("cluster_id"):
        xs = np.sort(grp.x.to_numpy())
        n = len(xs)
        e = 0.01 * n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = math.floor(q * (n - 1))
            v = got[cid][name]
            below, upto = int((xs < v).sum()), int((xs <= v).sum())
            assert below <= target + e and upto > target - e


def test_approx_seeds_within_stated_error(spark, small_dir):
    import numpy as np

    from rankmeans.operators import seeding
    from rankmeans.plans import seed_steps
    from rankmeans.plans.common import field_points

    xs = np.sort(np.array([r["x"] for r in field_points(spark, small_dir).select("x").collect()]))
    n = len(xs)
    e = math.ceil(0.001 * n)
    ranks = seeding.seed_ranks(n, 3, "one_column")
    got = sorted((r["seed_no"], r["value"]) for r in seed_steps.approx_seed_scalar(spark, small_dir).collect())
    assert [g[0] for g in got] == list(range(len(ranks)))
    for (_, v), t in zip(got, ranks):
        assert int((xs < v).sum()) <= t + e and int((xs <= v).sum()) > t - e
