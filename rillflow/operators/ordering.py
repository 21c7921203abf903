"""Ordering operators: per-key sequence numbers, key partitioning, replay order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import ensure_checkpoint_dir


def sequence_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "seq",
                    total: str | None = None, partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each key by ``order`` (a total order), skew-safe.

    A plain ranking window sends every row of a key to one task, so a key with
    a third of the rows makes one task do a third of the work. Here the rows
    are range-partitioned on (keys, order): a hot key spreads over several
    adjacent partitions. Each row gets its position within its (partition,
    key) slice, plus the sizes of the same key's slices in earlier partitions,
    which come from a small per-(partition, key) aggregate. ``total`` names an
    optional column with the key's row count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    ensure_checkpoint_dir(spark)
    # The slice of every row is read twice (for its local number and for the
    # slice sizes). Range bounds come from a sample whose order is not fixed
    # after a shuffle, so the assignment is written once with a reliable
    # checkpoint and both reads use the same one, also after a lost executor.
    ranged = df.repartitionByRange(n, *key_cols, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*order)))
    sizes = local.groupBy("_pid", *keys).agg(F.max("_local").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    if total:
        offsets = offsets.withColumn(total, F.sum("_size").over(Window.partitionBy(*keys)))
    # Null keys number their rows like any other key.
    renamed = offsets.select("_offset", *([total] if total else []),
                             *[F.col(c).alias(f"_of_{c}") for c in ("_pid", *keys)])
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in ("_pid", *keys)]
    out = local.join(renamed, same).drop(*[f"_of_{c}" for c in ("_pid", *keys)])
    return out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("long")).drop("_pid", "_local", "_offset")


# --- looking along keys of any length -----------------------------------------------

def sliced(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Range-partition rows on (keys, order) and name each one's partition in ``_slice``.

    A long key then spreads over adjacent slices, and at most one key goes on from one
    slice to the next. The functions below look along a key within a slice and hand
    over at its edge what concerns that key: a table of one row per slice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # As in sequence_within, the slices are read twice and must stay the same.
    return df.repartitionByRange(*keys, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()


def _neighbour(rows: DataFrame, keys: list[str], order: list[str], columns: list[str], name: str, later: bool) -> DataFrame:
    look, outermost = (F.lead, F.min) if later else (F.lag, F.max)
    edge = F.struct(F.struct(*keys).alias("key"), F.struct(*order).alias("order"), F.struct(*columns).alias("row"))
    edges = rows.groupBy("_slice").agg(outermost(edge).alias("_edge"))
    edges = edges.select("_slice", look("_edge").over(Window.orderBy("_slice")).alias("_edge"))
    within = look(F.struct(*columns)).over(Window.partitionBy("_slice", *keys).orderBy(*order))
    goes_on = F.when(F.struct(*keys).eqNullSafe(F.col("_edge.key")), F.col("_edge.row"))
    return (rows.withColumn("_within", within).join(F.broadcast(edges), "_slice")
            .withColumn(name, F.coalesce("_within", goes_on)).drop("_within", "_edge"))


def next_row(rows: DataFrame, keys: list[str], order: list[str], columns: list[str], name: str = "next") -> DataFrame:
    """Add a struct of ``columns`` from the key's following row; null for its last. ``rows`` are :func:`sliced`."""
    return _neighbour(rows, keys, order, columns, name, later=True)


def previous_row(rows: DataFrame, keys: list[str], order: list[str], columns: list[str], name: str = "previous") -> DataFrame:
    """Add a struct of ``columns`` from the key's row before; null for its first. ``rows`` are :func:`sliced`."""
    return _neighbour(rows, keys, order, columns, name, later=False)


def running_count(rows: DataFrame, keys: list[str], order: list[str], counted: Column, name: str) -> DataFrame:
    """Add how many rows of the key are ``counted`` up to and with this one. ``rows`` are :func:`sliced`."""
    rows = rows.withColumn("_counted", counted.cast("int"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy("_slice", *keys).agg(F.sum("_counted").alias("_n"))
              .withColumn("_earlier", F.sum("_n").over(earlier)).where("_earlier > 0")
              .select(F.col("_slice").alias("_of"), F.struct(*keys).alias("_key"), "_earlier"))
    same = (F.col("_slice") == F.col("_of")) & F.struct(*keys).eqNullSafe(F.col("_key"))
    # Rows equal in their order lie in one slice, and there each is counted apart.
    upto = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn(name, F.sum("_counted").over(upto)).join(F.broadcast(counts), same, "left")
            .withColumn(name, F.col(name) + F.coalesce("_earlier", F.lit(0))).drop("_counted", "_of", "_key", "_earlier"))


def with_next(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the key's following row by ``order``; null for its last row."""
    return next_row(sliced(df, keys, order), keys, order, columns).drop("_slice")


def number_sessions(df: DataFrame, keys: list[str], order: list[str], gap: int, name: str = "session_no") -> DataFrame:
    """Number each key's sessions from 1: a row more than ``gap`` after the row before it starts a new one.

    ``order`` is a total order of a key's rows that begins with the column ``gap``
    applies to, which is never null.
    """
    rows = previous_row(sliced(df, keys, order), keys, order, order[:1])
    before = F.col("previous")[order[0]]
    starts = before.isNull() | (F.col(order[0]) - before > gap)
    return running_count(rows, keys, order, starts, name).drop("_slice", "previous")


def partition_by_key(df: DataFrame, key: str = "event_key", n: int | None = 20) -> DataFrame:
    """Hash-partition into ``n`` partitions so all rows of a key are written by one task.

    Without ``n`` there are as many as the session shuffles into, or fewer for little data.
    """
    return df.repartition(n, key) if n else df.repartition(key)


def order_for_replay(df: DataFrame, key: str = "event_key", time: str = "event_time",
                     batch: str | None = None) -> DataFrame:
    """Sort each partition by key, then event time (nulls first), then value to break ties.

    With a ``batch`` column, a key's earlier batches come before its later ones.
    """
    extra = [c for c in ("value", "spool_file", "line_no") if c in df.columns]
    return df.sortWithinPartitions(key, *([batch] if batch else []), F.col(time).asc_nulls_first(), *extra)
