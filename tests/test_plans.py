"""Physical plans: no Python in the fitting loop, map-side combining, pruned scans."""

from __future__ import annotations

from rankmeans.operators import lloyd
from rankmeans.plans import seed_steps
from rankmeans.plans.common import current_records, deduped_lines, nine_field_points
from rankmeans.sources import records as R


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_has_no_python_and_combines_before_its_only_shuffle(spark, small_dir):
    table, n, _ = lloyd.prepare_points(nine_field_points(spark, small_dir), [f"f{i}" for i in range(9)])
    try:
        cents = [(0, [0.5, 0.7, 3, 150, 4, 0, 0, 0, 1]), (1, [0.5, 0.7, 3, 250, 4, 0, 0, 0, 1])]
        plan = _plan(lloyd.round_query(table, 9, cents))
    finally:
        table.unpersist()
    final = plan.split("== Final Plan ==")[1]
    above_cache = final.split("TableCacheQueryStage")[0].split("InMemoryTableScan")[0]
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert above_cache.count("Exchange") <= 1
    assert "partial_sum" in above_cache


def test_line_dedupe_combines_map_side(spark, small_dir):
    plan = _plan(deduped_lines(spark, small_dir))
    assert "partial_max" in plan


def test_record_fit_reads_only_needed_columns(spark, small_dir):
    df = R.eval_points(current_records(spark, small_dir, ["unit_id", "eval_score", "left_flag"]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "pay_band" not in plan and "monthly_hours" not in plan


def test_seeds_do_not_cache_stored_rows_again(spark, small_dir, monkeypatch):
    cached = []
    monkeypatch.setattr(seed_steps, "keep", lambda df: cached.append(df) or df)
    assert seed_steps.assign_vector(spark, small_dir).count() > 0
    assert not cached
