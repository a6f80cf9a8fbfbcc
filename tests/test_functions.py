import pytest
from pyspark.sql import functions as F

from quantfold.functions import normalize_symbol, round6, to_float32, vendor_number


def test_vendor_number_parses_only_finite_decimals(spark):
    cells = ["3.5", "-", "", None, "NaN", " 12 ", "-0.4", "1.5e3", "inf", "1e999", "12abc", "　12　", "+.5"]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = [r[0] for r in df.select(vendor_number(F.col("v"))).collect()]
    assert got == [3.5, 0.0, 0.0, 0.0, 0.0, 12.0, -0.4, 1500.0, 0.0, 0.0, 0.0, 12.0, 0.5]
    kept = [r[0] for r in df.select(vendor_number(F.col("v"), fill=None)).collect()]
    assert kept[1] is None and kept[3] is None and kept[0] == 3.5


def test_normalize_symbol(spark):
    df = spark.createDataFrame([(" sh000300",), ("ab/c\\d ",), ("000001",)], "s string")
    assert [r[0] for r in df.select(normalize_symbol(F.col("s"))).collect()] == ["SH000300", "AB_C_D", "000001"]


def test_round6_and_float32(spark):
    df = spark.createDataFrame([(0.1234565,), (-0.0000005,), (10.01,)], "x double")
    got = df.select(round6(F.col("x")), to_float32(F.col("x"))).collect()
    assert got[0][0] == pytest.approx(0.123457)
    assert got[2][1] == pytest.approx(10.01, abs=1e-6) and got[2][1] != 10.01
