"""Exports of the page-visit table stored by day, with a digest of each day's rows.

Two exports of one table are mostly equal. Their digests tell which days differ, so
that only those days' rows are read to compare them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.schemas import VISIT_COLUMNS, VISIT_DDL


def _row_digests() -> list[Column]:
    """The two halves of each row's MD5 digest as numbers; nulls and texts can't be mistaken for each other."""
    text = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in VISIT_COLUMNS]))
    return [F.conv(F.substring(F.md5(text), start, 16), 16, 10).cast("decimal(20,0)") for start in (1, 17)]


def store_export(rows: DataFrame, path: str) -> None:
    """Write an export's distinct rows below ``path``, by the day of ``visit_time``, and a digest of each day.

    A day's digest is the number of its rows and the sums of their digests, which no
    order of rows changes. A day with very many rows is written by several tasks.
    """
    spark = rows.sparkSession
    by_day = rows.select(*VISIT_COLUMNS).distinct().withColumn("day", F.col("visit_time").cast("date"))
    by_day.repartitionByRange("day", "visit_id").write.partitionBy("day").parquet(f"{path}/rows")
    first, second = _row_digests()
    (read_export(spark, path).groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.sum(first).alias("first"), F.sum(second).alias("second"))
     .write.parquet(f"{path}/digests"))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a stored export, with their ``day``."""
    return spark.read.schema(f"{VISIT_DDL}, day date").parquet(f"{path}/rows")


def differing_days(spark: SparkSession, old: str, new: str) -> DataFrame:
    """The days, null among them, whose rows are not the same in two stored exports."""
    digests = spark.read.parquet(f"{old}/digests").unionByName(spark.read.parquet(f"{new}/digests"))
    return digests.groupBy(*digests.columns).count().where("count = 1").select("day").distinct()


def read_differing(spark: SparkSession, old: str, new: str) -> tuple[DataFrame, DataFrame]:
    """The rows of both exports on the days that differ; other days' files are not opened.

    The list of days passes through the driver. It is as long as the calendar, not the table.
    """
    days = [r["day"] for r in differing_days(spark, old, new).collect()]
    wanted = F.col("day").isin([d for d in days if d is not None])
    if None in days:
        wanted = wanted | F.col("day").isNull()
    return tuple(read_export(spark, path).where(wanted).select(*VISIT_COLUMNS) for path in (old, new))
