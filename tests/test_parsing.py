"""Splitting and number rules on lines made up for the test, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankmeans.functions import parsing as P
from rankmeans.sources import lines as L


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "value string").select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value,fields",
    [
        ("1,2,,", ["1", "2"]),
        ("", [""]),
        (",,,", [""]),
        ("   ", ["   "]),
        ("1,,3", ["1", "", "3"]),
        ("1,2,,\r", ["1", "2", "", "\r"]),
        ("a;b;c", ["a;b;c"]),
    ],
)
def test_split_fields(spark, value, fields):
    assert _one(spark, value, P.split_fields(F.col("value"))) == fields


@pytest.mark.parametrize(
    "field,ok",
    [
        ("0.38", True),
        (" 2.5 ", True),
        ("7.4E-01", True),
        ("-3", True),
        ("+.5", True),
        ("5.", True),
        ("1\r", True),
        ("", False),
        ("n/a", False),
        ("NULL", False),
        ("-", False),
        ("?", False),
        ("NaN", False),
        ("Infinity", False),
        ("-Infinity", False),
        ("−0.5", False),
        (" 0.5", False),
        ("1.5f", False),
        ("0x1p3", False),
    ],
)
def test_number_rule(spark, field, ok):
    assert _one(spark, field, P.is_number(F.col("value"))) is ok


def _lines(spark, values):
    rows = [(1, i, 7, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, L.LINE_SCHEMA)


def test_reasons_and_points(spark):
    values = [
        "0.38,0.53,2,157,3,0,1,0,0",
        "0.38,0.53,2,157,3,0,1,0,0,,",
        " 0.38 ,0.53,2,157,3,0,1,0,0\r",
        "",
        "   ",
        "1,,3",
        "a,2",
        "self_score,eval_score,projects,monthly_hours,tenure_years,incident,left_flag,promoted,pay_band",
        "0.1;0.2;3;4;5;0;0;0;1",
        "0.1,0.2,3,4,5,0,0,0,NaN",
        "0.1,0.2,3,4,5,0,0,0,1,9",
    ]
    df = L.judge_lines(_lines(spark, values))
    got = {r["line_no"]: r["reason"] for r in df.collect()}
    assert got == {
        0: None,
        1: None,
        2: None,
        3: "blank",
        4: "blank",
        5: "wrong_width",
        6: "wrong_width",
        7: "not_a_number",
        8: "wrong_width",
        9: "not_a_number",
        10: "wrong_width",
    }
    pts = L.row_points(_lines(spark, values)).orderBy("line_no").collect()
    assert [r["line_no"] for r in pts] == [0, 1, 2]
    assert pts[2]["f0"] == pytest.approx(0.38)

    col1 = {r["line_no"]: r["x"] for r in L.column_points(_lines(spark, values), 1).collect()}
    # '1,,3' has an empty field 1; 'a,2' has a number there.
    assert 5 not in col1 and col1[6] == 2.0
    assert col1[0] == float(__import__("numpy").float32(0.53))


def test_project_vectors_width_free(spark):
    df = L.project_vectors(_lines(spark, ["1, 2.5 ", "1,,3", "4,5,6"])).orderBy("line_no").collect()
    assert df[0]["features"] == [1.0, 2.5] and df[0]["width"] == 2
    assert df[1]["features"] is None
    assert df[2]["features"] == [4.0, 5.0, 6.0]


def test_dedupe_keeps_latest_delivery(spark):
    rows = [
        (1, 0, 7, "old", "2026-01-01 00:00:00"),
        (1, 0, 7, "new", "2026-01-02 00:00:00"),
        (1, 0, 7, "new", "2026-01-02 00:00:00"),
        (1, 1, None, "b", "2026-01-01 00:00:00"),
        (1, 1, None, "c", "2026-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "batch_id bigint, line_no bigint, unit_id bigint, value string, t string").select(
        "batch_id", "line_no", "unit_id", "value", F.to_timestamp("t").alias("arrived_at")
    )
    got = {r["line_no"]: r for r in L.dedupe_lines(df).collect()}
    assert got[0]["value"] == "new" and got[0]["copies"] == 3
    assert str(got[0]["first_arrived_at"]).startswith("2026-01-01")
    assert got[1]["value"] == "c" and got[1]["unit_id"] is None


def test_vectors_hold_every_double(spark):
    """A number beyond 32 bits is a double like any other; one beyond 64 bits is not."""
    df = spark.createDataFrame([("1,1e39",), ("1,1e400",), ("1,x",)], "value string")
    vectors = df.select(P.vector_of(P.split_fields(F.col("value"))).alias("v")).collect()
    assert [r.v for r in vectors] == [[1.0, 1e39], None, None]


def test_whole_lines_follow_the_number_rule(spark):
    """Made-up lines: one pattern for the line judges like the rule for each field."""
    fields = ["0.38", " 2.5\t", "7.4E-01", "-3", "+.5", "5.", "1\r", "3e38", "3.5e38", "4" + "0" * 38, "1e400", "", ".", "1e", "e5", "NaN", "1.5f", "\u22120.5", "1 2", "1\n"]
    lines = [f"{f},1,2" for f in fields] + [f"1,2,{f},," for f in fields]
    judged = L.judge_lines(_lines(spark, lines), 3).select("fields", "reason", F.forall("fields", lambda f: P.is_number(f)).alias("numbers"))
    for r in judged.collect():
        if len(r.fields) == 3:
            assert (r.reason is None) == r.numbers, r.fields


def test_numbers_of_a_line_follow_the_number_rule(spark):
    """Made-up lines: all fields cast at once are judged like each field by its pattern."""
    fields = ["0.38", " 2.5\t", "7.4E-01", "-3", "+.5", "5.", "1\r", "", ".", "1e", "e5", "NaN", "1.5f", "2d", "0x1p3", "Infinity", "−0.5", "1 2", "1-2", "1\n", " 1", "٣"]
    lines = [f"{f},1,x" for f in fields]
    got = L.with_numbers(_lines(spark, lines)).select("numbers", P.to_double(F.get(P.split_fields(F.col("value")), 0)).alias("first"))
    for r in got.collect():
        assert r.numbers == [r.first, 1.0, None]
