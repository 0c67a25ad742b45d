import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playlog.functions import times as tf

UTC_10 = dt.datetime(2024, 1, 24, 10, 0, 0)

ACCEPTED = [
    ("2024-01-24T10:00:00.000Z", UTC_10),
    ("2024-01-24T10:00:00Z", UTC_10),
    ("2024-01-24T10:00:00.0Z", UTC_10),
    ("2024-01-24T10:00:00.000000Z", UTC_10),
    ("2024-01-24T10:00:00.000+00:00", UTC_10),
    ("2024-01-24T12:00:00+02", UTC_10),
    ("2024-01-24T05:00:00-05:00", UTC_10),
    ("2024-01-24T10:00:00.123456Z", dt.datetime(2024, 1, 24, 10, 0, 0, 123456)),
    ("2024-01-24T10:00:00.1Z", dt.datetime(2024, 1, 24, 10, 0, 0, 100000)),
]
# Made-up malformed time texts.
REJECTED = ["junk", "", "2024-01-24", "2024-01-24T10:00Z", "2024-01-24 10:00:00Z", "2024-02-30T10:00:00Z",
            "2024-01-24T10:00:00.1234567Z", " 2024-01-24T10:00:00Z", "2024-01-24T10:00:00"]


def _parse(spark, texts, fn=tf.parse_play_time):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_accepted_spellings_give_the_same_instant(spark):
    got = _parse(spark, [t for t, _ in ACCEPTED])
    assert got == [want for _, want in ACCEPTED]


def test_rejected_texts_give_null(spark):
    assert _parse(spark, REJECTED + [None]) == [None] * (len(REJECTED) + 1)


@pytest.mark.parametrize("text", ["junk", "2024-01-24T10:00Z"])
def test_strict_parse_fails_the_job(spark, text):
    with pytest.raises(PySparkException):
        _parse(spark, [text], tf.parse_play_time_strict)


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-24T23:30:00Z",), ("2024-01-25T00:30:00+02:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(tf.utc_date(tf.parse_play_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2024, 1, 24), dt.date(2024, 1, 24)]


def test_week_cutoff_and_lookback(spark):
    row = spark.range(1).select(
        tf.week_cutoff(dt.date(2024, 1, 30)).alias("cutoff"),
        tf.lookback_start(tf.utc_instant(dt.datetime(2024, 1, 30, 12)), 2).alias("start"),
        tf.epoch_seconds(tf.parse_play_time(F.lit("2024-01-24T10:00:00.999Z"))).alias("secs"),
    ).first()
    assert row.cutoff == dt.datetime(2024, 1, 23)
    assert row.start == dt.datetime(2024, 1, 30, 10)
    assert row.secs == 1706090400


def test_text_prefilter_never_drops_a_play_in_the_window(spark):
    # Offsets move the local date up to a day away from the UTC date.
    texts = ["2024-01-22T23:30:00-01:00", "2024-01-23T00:00:00Z", "2024-01-23T05:00:00+09:00", "2024-01-21T23:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "played_at string")
    day = dt.date(2024, 1, 23)
    exact = df.where(tf.parse_play_time("played_at") >= tf.utc_midnight(day))
    assert exact.subtract(df.where(tf.text_may_reach("played_at", day))).count() == 0
    assert exact.count() == 2
