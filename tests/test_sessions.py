import datetime as dt

from playlog.operators.sessions import sessions


def test_sessions_cross_midnight_and_split_on_long_gaps(spark):
    # Made-up plays of two listeners.
    t = dt.datetime(2024, 1, 24, 23, 40)
    rows = [
        (1, t),
        (1, t + dt.timedelta(minutes=10)),  # same session
        (1, t + dt.timedelta(minutes=40)),  # 30 minutes later: same session, next UTC day
        (1, t + dt.timedelta(minutes=40)),  # a second play at the same instant
        (1, t + dt.timedelta(minutes=70, seconds=1)),  # just over 30 minutes: new session
        (1, t + dt.timedelta(days=2)),  # days later: new session
        (2, t + dt.timedelta(minutes=5)),
    ]
    plays = spark.createDataFrame(rows, "user_id bigint, play_time timestamp")
    got = sorted(tuple(r) for r in sessions(plays).collect())
    assert got == [
        (1, 1, t, t + dt.timedelta(minutes=40), 4),
        (1, 2, t + dt.timedelta(minutes=70, seconds=1), t + dt.timedelta(minutes=70, seconds=1), 1),
        (1, 3, t + dt.timedelta(days=2), t + dt.timedelta(days=2), 1),
        (2, 1, t + dt.timedelta(minutes=5), t + dt.timedelta(minutes=5), 1),
    ]
