"""Drops, plates and imagers, with the rows that small made-up logs must give."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from screenlens.operators import captures as C
from screenlens.operators.images import MODE_8UC3
from screenlens.session import IMAGE_STRUCT

LOG = "path string, plate string, well string, imager string, imaged_at timestamp"


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


@pytest.fixture()
def log(spark):
    rows = [
        ("b", "P1", "A01", "x", at(2)), ("a", "P1", "A01", "x", at(2)), ("a", "P1", "A01", "x", at(2)), ("c", "P1", "A01", "x", at(1)), ("d", "P1", "A01", "x", None),
        ("e", "P1", "A02", "x", None), ("f", "P1", "a02", "x", at(3)), ("g", "P2", "A01", "x", at(4)), ("h", None, "A01", "x", at(1)), ("i", "P2", None, "x", at(1)),
    ]
    return spark.createDataFrame(rows, LOG)


@pytest.fixture()
def verdicts(spark):
    rows = [("a", True), ("b", True), ("b", None), ("c", True), ("c", False), ("d", True), ("e", True), ("e", True), ("f", False), ("h", True), (None, True), ("z", True)]
    return spark.createDataFrame(rows, "id string, crystal boolean")


def test_first_crystal_of_each_drop(log, verdicts):
    found = {(r.plate, r.well): tuple(r)[2:] for r in C.drop_history(log, verdicts).collect()}
    assert found == {
        ("P1", "A01"): (4, 3, 3, at(1), at(2), at(2), "a"),
        ("P1", "A02"): (1, 1, 1, None, None, None, None),
        ("P1", "a02"): (1, 1, 0, at(3), at(3), None, None),
        ("P2", "A01"): (1, 0, 0, at(4), at(4), None, None),
    }
    again = C.drop_history(log, verdicts.union(verdicts))
    assert {(r.plate, r.well): tuple(r)[2:] for r in again.collect()} == found


def test_hit_rate_of_each_plate(log, verdicts):
    assert sorted(map(tuple, C.plate_hit_rates(log, verdicts).collect())) == [("P1", 3, 3, 2, 2 / 3), ("P2", 1, 0, 0, None)]


def test_drift_compares_with_the_last_week_that_has_photographs(spark):
    grey = lambda level, size: (None, 1, size, 3, MODE_8UC3, bytearray([level] * 3 * size))
    images = spark.createDataFrame([("a", grey(10, 1)), ("b", grey(20, 9)), ("c", grey(60, 2)), ("d", (None, -1, -1, -1, -1, None)), ("e", grey(1, 1))], f"path string, image {IMAGE_STRUCT.simpleString()}")
    # 1 March 2026 is a Sunday.
    utc = lambda day, hour: F.timestamp_seconds(F.lit(int(dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc).timestamp())))
    taken = [("a", "x", utc(2, 0)), ("b", "x", utc(8, 23)), ("b", "x", utc(8, 23)), ("c", "x", utc(23, 5)), ("d", "x", utc(9, 0)), ("e", "X ", utc(1, 23)), ("e", None, utc(1, 0)), ("a", "x", F.lit(None).cast("timestamp"))]
    log = None
    for path, imager, instant in taken:
        row = spark.range(1).select(F.lit(path).alias("path"), F.lit(imager).cast("string").alias("imager"), instant.alias("imaged_at"))
        log = row if log is None else log.union(row)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert sorted(map(tuple, C.imager_drift_by_week(log, images).collect())) == [
                ("X ", dt.date(2026, 2, 23), 1, 1.0, None), ("x", dt.date(2026, 3, 2), 2, 15.0, None), ("x", dt.date(2026, 3, 23), 1, 60.0, 15.0),
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
