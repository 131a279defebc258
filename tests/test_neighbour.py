"""Next / previous rows computed in bounded groups equal plain window lead / lag."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rulestream.operators.changelog import neighbour


def test_neighbour_equals_window_functions(spark):
    rnd = random.Random(7)
    base = dt.datetime(2022, 1, 1)
    # one hot key, one rare key and NULL keys; ties on ts broken by seq
    rows = [(rnd.choice(["hot", "hot", "hot", "rare", None]), base + dt.timedelta(minutes=rnd.randint(0, 900)), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, seq long")
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000))
    got = neighbour(df, ["k"], ["ts", "seq"], hour, ["ts", "seq"], "next", "n_")
    w = Window.partitionBy("k").orderBy("ts", "seq")
    want = df.select("seq", F.lead("ts").over(w).alias("w_ts"), F.lead("seq").over(w).alias("w_seq"))
    j = got.join(want, "seq")
    assert j.count() == 300
    assert j.where(~(F.col("n_ts").eqNullSafe(F.col("w_ts")) & F.col("n_seq").eqNullSafe(F.col("w_seq")))).count() == 0
    prev = neighbour(df, ["k"], ["seq"], F.floor(F.col("seq") / 7), ["ts"], "prev", "p_")
    want_prev = df.select("seq", F.lag("ts").over(Window.partitionBy("k").orderBy("seq")).alias("w_ts"))
    assert prev.join(want_prev, "seq").where(~F.col("p_ts").eqNullSafe(F.col("w_ts"))).count() == 0
