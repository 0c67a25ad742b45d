import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playlog.operators.numbering import bucketed_row_number


def test_bucketed_numbering_equals_row_number(spark):
    # Made-up plays: listener 1 plays far more than the others, with ties in time.
    start = dt.datetime(2024, 2, 20)
    rows = [(1, f"s{i % 7}", start + dt.timedelta(minutes=(i * 7) % 5000)) for i in range(3000)]
    rows += [(u, f"s{i}", start + dt.timedelta(hours=i)) for u in (2, 3) for i in range(40)]
    plays = spark.createDataFrame(rows, "user_id bigint, song_name string, play_time timestamp")
    order = [F.col("play_time").desc(), F.col("song_name").asc_nulls_last()]
    got = bucketed_row_number(plays, ["user_id"], order, F.date_trunc("hour", "play_time"), bucket_descending=True)
    want = plays.withColumn("position", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    pick = ["user_id", "position", "play_time"]
    assert sorted(got.select(*pick).collect()) == sorted(want.select(*pick).collect())
