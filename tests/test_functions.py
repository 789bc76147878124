"""Column functions on small made-up rows, checked against plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepath.functions import classify as CL
from carepath.functions.numbers import DECIMAL, canonical_text, rounded_quotient, strict_decimal


@pytest.mark.parametrize("text, expected", [
    ("12.50", "12.5"), ("007", "7"), ("0", "0"), ("-0.0", "0"), ("10", "10"),
    ("-2.5", "-2.5"), ("3.333333", "3.333333"), ("100", "100"), ("+4", "4")])
def test_canonical_text(spark, text, expected):
    got = spark.range(1).select(canonical_text(F.lit(text).cast(DECIMAL)).alias("c")).first().c
    assert got == expected


@pytest.mark.parametrize("n, d, expected", [
    ("10", "3", "3.333333"), ("21", "2", "10.5"), ("5", "0", "0"), ("2", "3", "0.666667"),
    ("-2", "3", "-0.666667"), ("1", "0.5", "2")])
def test_rounded_quotient(spark, n, d, expected):
    q = rounded_quotient(F.lit(n).cast(DECIMAL), F.lit(d).cast(DECIMAL))
    assert spark.range(1).select(canonical_text(q).alias("q")).first().q == expected


def test_strict_decimal_fails_on_text(spark):
    # 'x1' is a deliberately malformed number, made up for the test.
    with pytest.raises(Exception, match="not a number"):
        spark.range(1).select(strict_decimal(F.lit("x1"))).collect()


def test_strict_decimal_keeps_null(spark):
    assert spark.range(1).select(strict_decimal(F.lit(None).cast("string")).alias("v")).first().v \
        is None


def python_outcome(n, mhos, cgi, var, age):
    def gain():
        adult = var is not None and age is not None and var >= 4 and age >= 15
        child = var is not None and age is not None and var >= 7 and age < 15
        return adult or child
    if n == 1:
        return "3"
    if mhos is not None and mhos > 0 and cgi is not None and cgi > 0:
        return "2" if gain() and cgi < 4 else "1"
    if mhos is not None and mhos > 0 and (cgi is None or cgi == 0):
        return "2" if gain() else "1"
    if mhos is not None and mhos == 0 and cgi is not None and cgi > 0:
        return "2" if cgi < 4 else "1"
    return "1"


def test_condition_at_exit_matches_brute_force(spark):
    values = [None, 0, 1, 3, 4, 7]
    rows = [(n, m, c, v, a) for n in (None, 1, 2) for m in (None, 0, 5) for c in values
            for v in (None, 3, 4, 6, 7) for a in (None, 14, 15)]
    schema = "n int, mhos int, cgi int, var int, age int"
    df = spark.createDataFrame(rows, schema)
    dec = [F.col(c).cast(DECIMAL) for c in ("n", "mhos", "cgi", "var")]
    out = df.select("*", CL.condition_at_exit(*dec, F.col("age")).alias("r")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r.r == python_outcome(r.n, r.mhos, r.cgi, r.var, r.age), r


def test_session_mode(spark):
    rows = [("2", "1"), ("2", "0"), ("0", "3"), ("0", "0"), (None, "1")]
    df = spark.createDataFrame(rows, "t string, r string")
    got = [x.m for x in df.select(CL.session_mode(F.col("t"), F.col("r")).alias("m")).collect()]
    assert got == ["2", "1", "3", None, None]


def test_decimal_type_is_18_6():
    assert (DECIMAL.precision, DECIMAL.scale) == (18, 6)
