"""Vote-time parsing and formatting do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ballotline.functions.times import parse_vote_time, utc_text, whole_seconds


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(F.unix_micros(parse_vote_time(F.col("t")))).collect()]


def _micros(*args):
    return int(dt.datetime(*args, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_accepted_spellings_and_rejects(spark):
    got = _parse(spark, ["2026-11-03 12:00:00", "2026-11-03T12:00:00Z", "2026-11-03T12:00:00.250Z",
                         "2026-02-30 10:00:00", "2026-11-03 12:00", "bad", "", "2026-11-03T12:00:00+01:00", None])
    assert got[:3] == [_micros(2026, 11, 3, 12), _micros(2026, 11, 3, 12), _micros(2026, 11, 3, 12) + 250_000]
    assert got[3:] == [None] * 6


def test_independent_of_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _parse(spark, ["2026-11-03 12:00:00"]) == [_micros(2026, 11, 3, 12)]
        df = spark.createDataFrame([(1,)], "x int").select(
            utc_text(whole_seconds(F.lit(dt.datetime(2026, 11, 3, 12, 0, 0, 750000, tzinfo=dt.timezone.utc))
                                   .cast("timestamp"))).alias("t"))
        assert df.first().t == "2026-11-03 12:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
