"""Column decoders on hand-made values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from citystar import functions as cf


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def decode(spark, values, expr, kind="string"):
    return [r[0] for r in one_column(spark, values, kind).select(expr(F.col("x"))).collect()]


def test_hemisphere_latitudes(spark):
    values = ["12.5S", "39.38N", "12.5n", "12.5E", "12.5", "abcN", "", "39.38N ", None, "N", " 7.0N"]
    assert decode(spark, values, cf.latitude_from_text) == [
        -12.5, 39.38, None, None, None, None, None, None, None, None, 7.0]


def test_hemisphere_longitudes(spark):
    assert decode(spark, ["104.05W", "3.5E", "3.5N", "1.5dW"], cf.longitude_from_text) == [
        -104.05, 3.5, None, None]


def test_coordinate_pairs_put_longitude_first(spark):
    values = ["-119.77, 39.50", "-74.9", None, "x, 3", " 1.5 ,  2.5 ", "1,2,3"]
    lon = decode(spark, values, cf.pair_longitude)
    lat = decode(spark, values, cf.pair_latitude)
    assert lon == [-119.77, -74.9, None, None, 1.5, 1.0]
    assert lat == [39.5, None, None, 3.0, 2.5, 2.0]


def test_state_codes_from_regions(spark):
    assert decode(spark, ["US-NV", "US-U-A", "US", None, "US- TX\t"], cf.state_from_region) == [
        "NV", "U", None, None, "TX"]


def test_port_labels(spark):
    # Made-up labels covering spacing, extra pieces, tabs and missing commas.
    values = ["NAME , ST #INTL", "A, B, TX", "A", "A,", "\tMESA SEÑORA, DU ", None]
    assert decode(spark, values, cf.port_name) == ["NAME", "A", "A", "A", "MESA SEÑORA", None]
    assert decode(spark, values, cf.port_region) == ["ST #INTL", "B", None, "", "DU", None]


def test_compact_dates(spark):
    values = ["20160401", "2016040", "20161301", "20160230", "D/S", None, "2016-04-01"]
    assert decode(spark, values, lambda c: cf.compact_date(c, "yyyyMMdd")) == [
        dt.date(2016, 4, 1), None, None, None, None, None, None]
    assert decode(spark, ["01082017", "1012016", "13452016"], lambda c: cf.compact_date(c, "MMddyyyy")) == [
        dt.date(2017, 1, 8), None, None]


def test_truncating_integer_casts(spark):
    values = [2.7, -2.7, float("nan"), 5.5e10, None]
    assert decode(spark, values, cf.truncated, "double") == [2, -2, None, None, None]
    assert decode(spark, values, lambda c: cf.truncated(c, "bigint"), "double") == [
        2, -2, None, 55000000000, None]


def test_day_offsets(spark):
    assert decode(spark, [20545.0, 20545.9, None, float("nan")], cf.day_offset_date, "double") == [
        dt.date(2016, 4, 1), dt.date(2016, 4, 1), None, None]


def test_folder_dates(spark):
    values = ["2016/7/4/x.csv", "2016/07/04/x", "2016/2/30/x", "x/y/z/w", None, "2016/7"]
    assert decode(spark, values, cf.folder_date) == [
        dt.date(2016, 7, 4), dt.date(2016, 7, 4), None, None, None, None]


def test_folder_dates_stay_out_of_the_generated_loop(spark):
    dated = spark.range(1).select(F.concat("id", F.lit("/7/4/x")).alias("path")).select(cf.folder_date(F.col("path")))
    assert dated._jdf.queryExecution().executedPlan().toString().startswith("Project")  # what is in the loop begins with a star


def test_md5_key_has_no_separator_and_null_wins(spark):
    df = spark.createDataFrame([(1, dt.date(2013, 8, 1)), (None, dt.date(2013, 8, 1))], "id bigint, d date")
    keys = [r[0] for r in df.select(cf.md5_key(F.col("id"), F.col("d"))).collect()]
    import hashlib

    assert keys == [hashlib.md5(b"12013-08-01").hexdigest(), None]


def test_iso_weekday(spark):
    days = [dt.date(2016, 7, 4), dt.date(2016, 7, 10)]
    assert decode(spark, days, cf.iso_weekday, "date") == [1, 7]
