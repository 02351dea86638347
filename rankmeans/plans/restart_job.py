"""The scalar job with restart state: it can stop after any round and continue later.

After every completed round the round number, centroids, sizes and ranges
are stored as one small JSON file under the state folder.  A new attempt
reads the last stored round and continues from its centroids instead of
reseeding, so the rounds of all attempts add up to those of one
uninterrupted run and the result is the same.  The export is written to a
temporary folder and moved into place in one rename, so a stop while writing
leaves no export rather than a partial one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.operators import lloyd
from rankmeans.plans.common import DEFAULT_COLUMN, DEFAULT_K, deduped_lines, run_dir
from rankmeans.session import keep, list_names, path_exists, read_small_text, rename, write_small_text
from rankmeans.sources import lines as L
from rankmeans.sources.text import export_scalar

# Round budget of the first attempt when demonstrating a stop and restart.
FIRST_ATTEMPT_ROUNDS = 2


class RoundBudgetSpent(Exception):
    """Raised when an attempt has used its round budget before convergence."""


def _last_round(spark: SparkSession, state_dir: str) -> dict | None:
    names = [n for n in list_names(spark, state_dir) if n.startswith("round-") and n.endswith(".json")]
    return json.loads(read_small_text(spark, f"{state_dir}/{max(names)}")) if names else None


def _clusters(state: dict) -> list[lloyd.Cluster]:
    return [lloyd.Cluster(c["cluster_id"], [c["centroid"]], c["n_members"], [c["min_value"]], [c["max_value"]]) for c in state["clusters"]]


def run_resumable(
    spark: SparkSession,
    lines: DataFrame,
    state_dir: str,
    export_dir: str,
    index: int = DEFAULT_COLUMN,
    k: int = DEFAULT_K,
    round_budget: int | None = None,
) -> tuple[list[lloyd.Cluster], int]:
    """Run or continue the scalar job; returns final clusters and the total round count.

    Raises :class:`RoundBudgetSpent` when ``round_budget`` rounds ran in this
    attempt without convergence; call again to continue.
    """
    counts = keep(L.column_points(lines, index).groupBy("x").agg(F.count(F.lit(1)).alias("cnt")))
    try:
        table, n, _ = lloyd.prepare_points(counts, ["x"], weight="cnt")
        try:
            last = _last_round(spark, state_dir)
            if last is not None and last["converged"]:
                clusters, rounds = _clusters(last), last["round"]
            else:
                if last is None:
                    _, start = lloyd.rank_seeds(table, 1, n, k, "one_column")
                    first = 1
                else:
                    start = [(c.cluster_id, c.centroid) for c in _clusters(last)]
                    first = last["round"] + 1

                def persist(rnd: int, got: list[lloyd.Cluster], converged: bool) -> None:
                    state = {
                        "round": rnd,
                        "converged": converged,
                        "clusters": [
                            {"cluster_id": c.cluster_id, "centroid": c.centroid[0], "n_members": c.n_members,
                             "min_value": c.min_value[0], "max_value": c.max_value[0]}
                            for c in got
                        ],
                    }
                    write_small_text(spark, f"{state_dir}/round-{rnd:06d}.json", json.dumps(state))

                cap = None if round_budget is None else first - 1 + round_budget
                clusters, rounds, converged, _ = lloyd.iterate(table, 1, start, cap, on_round=persist, first_round=first)
                if not converged:
                    raise RoundBudgetSpent(f"stopped after round {rounds}")
            if not path_exists(spark, export_dir):
                tmp = f"{export_dir}.tmp-{uuid.uuid4().hex[:8]}"
                labelled = lloyd.label(counts, ["x"], [(c.cluster_id, c.centroid) for c in clusters])
                export_scalar(labelled, [(c.cluster_id, c.centroid[0]) for c in clusters], tmp, "cnt")
                rename(spark, tmp, export_dir)
        finally:
            table.unpersist()
    finally:
        counts.unpersist()
    return clusters, rounds


def cluster_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the scalar job after its first rounds, then restart it and let it finish."""
    out = run_dir(spark, "cluster_job_restart")
    try:
        clusters, _ = run_resumable(spark, deduped_lines(spark, data_dir), f"{out}/state", f"{out}/export", round_budget=FIRST_ATTEMPT_ROUNDS)
    except RoundBudgetSpent:
        clusters, _ = run_resumable(spark, deduped_lines(spark, data_dir), f"{out}/state", f"{out}/export")
    rows = [(c.cluster_id, c.centroid[0], c.n_members, c.min_value[0], c.max_value[0]) for c in clusters]
    return spark.createDataFrame(rows, "cluster_id int, centroid double, n_members bigint, min_value double, max_value double")
