"""Scalar helpers: NULL-keeping clip, growth, number parsing, white-space stripping."""

from pyspark.sql import functions as F

from peerval.functions.expr import clip, growth, strip_ws, to_double, to_long


def test_clip_keeps_null_and_limits(spark):
    df = spark.createDataFrame([(None,), (-3.0,), (0.5,), (9.0,)], "x double")
    out = [r[0] for r in df.select(clip("x", 0.0, 1.0)).collect()]
    assert out == [None, 0.0, 0.5, 1.0]



def test_growth_cases(spark):
    df = spark.createDataFrame([(None, 100.0), (100.0, None), (None, None), (110.0, 100.0)], "b double, a double")
    out = [r[0] for r in df.select(clip(growth("a", "b"), -1.0, 5.0)).collect()]
    assert out == [5.0, -1.0, 0.0, -10.0 / 110.0]


def test_number_parsing(spark):
    rows = [(" 12",), ("N/A",), ("",), ("1,234",), ("-3.5",), ("1e3",), ("NaN",), (None,), ("007",)]
    df = spark.createDataFrame(rows, "t string")
    out = [r[0] for r in df.select(to_double("t")).collect()]
    assert out == [12.0, None, None, None, -3.5, 1000.0, None, None, 7.0]
    assert [r[0] for r in df.select(to_long("t")).collect()][0] == 12


def test_strip_unicode_white_space(spark):
    # Made-up typed keys wrapped in tab, newline, no-break and ideographic spaces.
    rows = [("\t3000070007\n",), (" 1000010001　",), (" 1-2 ",), (None,)]
    out = [r[0] for r in spark.createDataFrame(rows, "t string").select(strip_ws("t")).collect()]
    assert out == ["3000070007", "1000010001", "1-2", None]
    assert spark.range(1).select(F.lit(1)).count() == 1


def test_numbers_followed_by_a_line_end(spark):
    df = spark.createDataFrame([("12\n",), ("12\x85",), ("12 ",), ("\xa07.5",)], "t string")
    assert [r[0] for r in df.select(to_double("t")).collect()] == [12.0, 12.0, 12.0, 7.5]


def test_clip_names_its_value_once_per_use():
    assert str(clip("amount", 0.0, 1.0)).count("amount") == 3
