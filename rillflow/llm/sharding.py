"""Globally shuffled shards, by a two-pass external shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.text import materialize, whole_text
from rillflow.session import work_dir


def shard_of(position: Column, rows: Column, n_shards: int) -> tuple[Column, Column]:
    """Cut positions 0 to rows - 1 into ``n_shards`` runs whose lengths differ by one at most.

    Returns the run of a position and the position's place in it.
    """
    small, longer = F.floor(rows / n_shards), rows % n_shards
    in_longer = longer * (small + 1)
    first = position < in_longer
    shard = F.when(first, F.floor(position / (small + 1))).otherwise(
        longer + F.floor((position - in_longer) / F.greatest(small, F.lit(1))))
    slot = F.when(first, position % (small + 1)).otherwise((position - in_longer) % F.greatest(small, F.lit(1)))
    return shard.cast("int"), slot.cast("long")


def write_shards(docs: DataFrame, n_shards: int, seed: int = 17, rows_per_bucket: int = 2048,
                 bucket_bytes: int = 32 << 20, path: str | None = None, stored: bool = False) -> DataFrame:
    """Write ``docs`` in random order as ``n_shards`` shards and return the written rows.

    The first pass scatters the rows over buckets by a seeded hash of the place
    where each row is stored, so that copies of a document part too. A bucket has
    about ``rows_per_bucket`` rows, and fewer where texts are so long that these
    would hold more than ``bucket_bytes``, so that it fits in a task's memory. The
    second pass shuffles each bucket (Fisher-Yates) and writes it.
    The buckets laid end to end are one random order of all rows; each shard is a
    run of it, so the shards' row counts differ by one at most.

    ``stored`` says that ``docs`` is a Parquet table as it was read; anything else
    is written first, since every pass must find the same rows in the same places.
    The order is the same whenever the same files are read.

    Below ``path`` (default: a new folder in the session's shared folder) each
    shard is a folder of Parquet files. The returned rows have the columns of
    ``docs`` and shard (int) and slot (long, 0, 1, ... in each shard); columns of
    ``docs`` with these two names are replaced. Nulls and repeated rows are kept
    as they are. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    if not stored:
        docs = materialize(docs, "unshuffled")
    n = docs.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(whole_text())).alias("bytes")).first()
    buckets = max(n["rows"] // rows_per_bucket, (n["bytes"] or 0) // bucket_bytes) + 1
    place = docs.metadataColumn("_metadata")
    key = F.xxhash64(F.lit(seed), place["file_path"], place["row_index"])
    rows = docs.select(F.pmod(key, F.lit(buckets)).alias("bucket"), key.alias("key"), F.struct("*").alias("doc"))

    # Where each bucket starts in the order of all rows: one row per bucket.
    order = Window.orderBy("bucket")
    starts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "bucket", (F.sum("n").over(order) - F.col("n")).alias("start"),
        F.sum("n").over(Window.partitionBy()).alias("rows"))

    by_key = F.array_sort(F.collect_list(F.struct("key", "doc")), lambda a, b: (
        F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0)))
    shuffled = (rows.groupBy("bucket").agg(by_key.alias("held"))
                .join(starts, "bucket")
                .select("start", "rows", F.posexplode(F.shuffle("held", seed)).alias("at", "held")))
    shard, slot = shard_of(F.col("start") + F.col("at"), F.col("rows"), n_shards)
    out = shuffled.select("held.doc.*", slot.alias("slot"), shard.alias("shard"))

    path = path or work_dir(spark, "shards")
    out.write.partitionBy("shard").parquet(path)
    fields = [f for f in out.schema.fields if f.name != "shard"]
    return spark.read.schema(T.StructType([*fields, T.StructField("shard", T.IntegerType())])).parquet(path)


def shard_digest(shards: DataFrame) -> DataFrame:
    """One row per written document: its size, checksum and place.

    size is the text's bytes in UTF-8 plus 16 for the record around it; a null
    text has none.
    """
    return shards.select(
        "doc_id", (F.octet_length(whole_text()) + 16).cast("long").alias("size"),
        F.crc32(whole_text()).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
