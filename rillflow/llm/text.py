"""Column expressions and small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole_text(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    ``lower`` also changes letters outside ASCII, so it serves only the texts
    that have none (their length in bytes equals that in characters).
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the session's shared folder and read it back.

    Later reads of it don't repeat the work, see the same rows each time, and
    don't depend on any executor that took part in making it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """Ask for joins with ``df`` that shuffle both sides.

    For tables with a row per document, key or link. Spark estimates a derived table
    from the compressed files below it, which can be a small part of what its rows
    take, and would then collect and broadcast more than the driver holds.
    """
    return df.hint("merge")


def broadcast_within(df: DataFrame, max_bytes: int) -> DataFrame:
    """Ask for a broadcast of ``df`` only if its rows take ``max_bytes`` at most.

    ``df`` should be a written table, so that measuring it is cheap: its rows' length
    as JSON, and 24 bytes for each value in them. Beyond the bound the join shuffles
    both sides.
    """
    row = F.to_json(F.struct("*"))
    values = F.length(row) - F.length(F.translate(row, ",", "")) + 1
    size = df.agg(F.sum(F.octet_length(row) + 24 * values)).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else shuffled(df)
