"""Read the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillflow.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, spread_on: str | None = None,
               partitions: int | None = None) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    Only the declared columns are read, and later projections prune the
    Parquet scan further. Jobs that parse every row before their first
    shuffle pass ``spread_on`` (a cheap column). With ``partitions``, or the
    session setting ``rillflow.scan.partitions``, their rows are first dealt over
    that many partitions, so that a table stored in one row group is parsed on
    every core. Leave both unset for tables that have many splits.
    """
    # JSON with a repeated key is valid; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
    partitions = partitions or int(spark.conf.get("rillflow.scan.partitions", "0"))
    return df.repartition(partitions, spread_on) if spread_on and partitions else df


def stream_path(root: str, name: str) -> str:
    """Path pattern a file stream can watch: matches ``name.parquet`` as a file or as a folder."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files, oldest file first."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(root, name))
