"""Small documents, odd ones among them, that the tests share. All text is made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BASE = " ".join(f"word{i}" for i in range(60))
SCHEMA = "doc_id long, text string, lang string, source string, bucket int, `key` string, shard string, n long"


def documents(spark: SparkSession) -> DataFrame:
    """Nulls, empty and long texts, ties, repeated rows, and extra columns named like the operators' own."""
    texts = [
        (1, BASE), (2, BASE), (3, BASE.upper()), (4, BASE + " tail"), (5, None), (6, ""), (7, " \n\t"), (8, "One"),
        (9, "one"), (10, "É one"), (11, "é one"), (12, " ".join(f"long{i % 977}" for i in range(20_000))),
        (13, "two words"), (13, "two words"), (None, "no id"), (None, None),
    ]
    rows = [(i, t, None if n % 5 == 0 else "en", [None, "a", "b", "c"][n % 4], n % 3, "k", "s", None)
            for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
