"""Click encoding, client-side batching and retry merging, on clicks made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from rillflow.operators.ordering import sequence_within

VIEW_DDL = ("view_id string, event_key string, link string, view_time_ms bigint, received_at timestamp, "
            "referrer string, user_agent string")
T = dt.datetime(2026, 3, 1)


def views(spark, rows):
    return spark.createDataFrame([(v, k, link, t, T + dt.timedelta(seconds=s), None, "ua")
                                  for v, k, link, t, s in rows], VIEW_DDL)


def test_sequence_within_matches_a_ranking_window_on_a_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    n = 3000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("key"),
        F.when(F.col("id") % 17 == 0, F.lit(None)).otherwise((F.col("id") * 7919) % 1000).alias("t"),
        F.col("id").alias("tie"))
    order = [F.col("t").asc_nulls_first(), F.col("tie")]
    ours = sequence_within(df, ["key"], order, name="seq", total="cnt", partitions=7)
    ref = df.withColumn("seq", F.row_number().over(Window.partitionBy("key").orderBy(*order)).cast("long")) \
        .withColumn("cnt", F.count("*").over(Window.partitionBy("key")))
    cols = ["key", "t", "tie", "seq", "cnt"]
    assert ours.select(cols).exceptAll(ref.select(cols)).count() == 0
    assert ours.count() == n


def test_sequence_within_is_consistent_on_shuffled_input(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    # rows come out of a shuffle in no fixed order, so range bounds sampled twice could differ
    df = (spark.range(20000).select((F.col("id") % 7).alias("key"), ((F.col("id") * 104729) % 5003).alias("t"),
                                    F.col("id").alias("tie"))
          .repartition(13).distinct())
    order = [F.col("t"), F.col("tie")]
    ours = sequence_within(df, ["key"], order, name="seq", partitions=11)
    ref = df.withColumn("seq", F.row_number().over(Window.partitionBy("key").orderBy(*order)).cast("long"))
    assert ours.count() == 20000
    assert ours.exceptAll(ref.select(*ours.columns)).count() == 0
