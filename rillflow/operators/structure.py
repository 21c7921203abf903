"""Profile the structure of JSON values: which places hold which types."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.operators.cdc import distinct_records
from rillflow.schemas import RECORD_ID
from rillflow.session import ship_package, work_dir

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
_INVALID = [("$", "invalid")]


def _not_json(name: str) -> None:
    raise ValueError(name)


def places(value: bytes) -> list[tuple[str, str]]:
    """The sorted, distinct (path, type) pairs of a JSON text; ``[("$", "invalid")]`` when it is none.

    Of a repeated field the last value counts. Values nested too deeply for the
    parser (about a thousand levels) count as invalid.
    """
    try:
        # Numbers are only named, so they aren't converted; NaN and Infinity are not JSON.
        root = json.loads(value.decode("utf-8"), parse_int=float, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return _INVALID
    found, open_values = set(), [("$", root)]
    while open_values:
        path, node = open_values.pop()
        found.add((path, _TYPES.get(type(node), "number")))
        if isinstance(node, dict):
            open_values += [(f"{path}.{name}", child) for name, child in node.items()]
        elif isinstance(node, list):
            open_values += [(f"{path}[*]", child) for child in node]
    # Half of a surrogate pair, escaped in a field's name, has no UTF-8 form.
    return sorted((path.encode("utf-8", "replace").decode("utf-8"), kind) for path, kind in found)


def profile_values(records: DataFrame) -> DataFrame:
    """Per topic, place and JSON type: the records that have it, and when the first and last were produced.

    Each value is reduced to its structure once, in a table in the shared folder. Records
    are then counted by a digest of their structure, so that no task holds a structure per
    record, and only the counts are unfolded into places.
    """
    spark = records.sparkSession
    ship_package(spark)

    @F.pandas_udf("string")
    def structure(values: pd.Series) -> pd.Series:
        return values.map(lambda v: json.dumps(places(v)))

    shaped = (records.where(F.col("record_value").isNotNull())
              .select(*RECORD_ID, "produced_at", structure("record_value").alias("structure"))
              .withColumn("digest", F.unhex(F.md5("structure"))))
    path = work_dir(spark, "structures")
    shaped.write.parquet(path)
    shaped = spark.read.schema(shaped.schema).parquet(path)
    counts = distinct_records(shaped, "digest", "produced_at").groupBy("topic", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min("produced_at").alias("first_at"), F.max("produced_at").alias("last_at"))
    # In files a repeated structure takes next to nothing, so their size says little about the texts'.
    shapes = counts.join(shaped.select("digest", "structure").distinct().hint("merge"), "digest")
    place = F.explode(F.from_json("structure", "array<array<string>>"))
    return (shapes.select("topic", place.alias("place"), "n", "first_at", "last_at")
            .groupBy("topic", F.col("place")[0].alias("path"), F.col("place")[1].alias("json_type"))
            .agg(F.sum("n").alias("n_records"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))
