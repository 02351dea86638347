"""Monthly refits against separate fits of the lines known each month, with a stop in between."""

from __future__ import annotations

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from rankmeans.operators import lloyd
from rankmeans.plans.common import NINE
from rankmeans.plans.growing_fit import refit_growing_lines
from rankmeans.session import list_names
from rankmeans.sources import lines as L


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up lines: one in January, many in February, none in March, corrections and more in April."""
    rng = random.Random(8)
    value = lambda: ",".join(str(round(rng.choice([1, 5, 9]) + rng.random(), 2)) for _ in range(9))
    at = lambda month, day: datetime.datetime(2025, month, day, 12, tzinfo=datetime.timezone.utc)
    rows = [(1, 0, 7, value(), at(1, 31)), (1, 1, 7, "not,a,row", at(1, 31))]
    rows += [(1, n, 7, value(), at(2, 1 + n % 28)) for n in range(2, 50)]
    rows += [(1, n, 7, value(), at(4, 1)) for n in range(40, 90)] + [(1, 1, 7, value(), at(4, 2)), (1, 5, 7, "broken", at(4, 3))]
    return spark.createDataFrame(rows, L.LINE_SCHEMA)


def test_equals_separate_fits(spark, lines, scratch):
    february, april = (datetime.datetime(2025, m, 1, tzinfo=datetime.timezone.utc) for m in (3, 5))
    fits, start = {}, None
    for month, end in ((2, february), (4, april)):
        known = L.row_points(L.dedupe_lines(lines.where(F.col("arrived_at") < F.lit(end))))
        start = lloyd.fit_points(known, NINE, 3, "all_columns", init=start and start.centroids())
        fits[month] = [(c.cluster_id, c.centroid, c.n_members) for c in start.clusters]
    fits[3] = fits[2]

    state = os.path.join(scratch, "months")
    early = refit_growing_lines(spark, lines.where(F.col("arrived_at") < F.lit(february)), state)
    assert {r.month.month for r in early.collect()} == {2}
    first_files = {n: os.stat(os.path.join(state, n)).st_mtime_ns for n in list_names(spark, state)}
    got: dict[int, list] = {}
    for r in refit_growing_lines(spark, lines, state).collect():
        got.setdefault(r.month.month, []).append((r.cluster_id, r.centroid, r.n_members))
    assert got == fits
    assert all(os.stat(os.path.join(state, n)).st_mtime_ns == t for n, t in first_files.items())
