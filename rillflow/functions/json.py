"""JSON helpers over Spark's VARIANT type.

Parsing to VARIANT keeps the distinctions the jobs need: invalid text parses
to null, a missing path is null, a JSON null is a variant null, and the JSON
type of every value can be tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Ends the array that a text is parsed in; no text ends in it by chance.
_END = "end-of-text-7c1f9a52"


def parse(text: Column) -> Column:
    """VARIANT of ``text``, or null when it is not valid JSON.

    The parser stops after the first complete value and ignores what follows. So
    the text is parsed as the first of two array elements: anything after its
    value then breaks the array or adds elements to it. Of a repeated object key
    the last value counts (``spark.sql.variant.allowDuplicateKeys``, which
    :func:`rillflow.sources.tables.read_table` switches on).
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    # A one-element array, so that the text is parsed once for all three lookups.
    return F.transform(F.array(both), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == _END) & F.try_variant_get(v, "$[2]", "variant").isNull(),
        F.try_variant_get(v, "$[0]", "variant")))[0]


def get(v: Column, path: str) -> Column:
    """The VARIANT at ``path``, SQL null when the path does not exist."""
    return F.try_variant_get(v, path, "variant")


def type_name(v: Column) -> Column:
    """JSON type of a VARIANT: STRING, OBJECT<...>, ARRAY<...>, BIGINT, VOID for null, ..."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return F.coalesce(type_name(v) == F.lit("STRING"), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(type_name(v).startswith("OBJECT"), F.lit(False))


def is_null_value(v: Column) -> Column:
    """True for a JSON null (present but null); false for missing or other values."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def as_text(v: Column) -> Column:
    """A JSON string's value; other JSON types give null."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def string_at(v: Column, path: str) -> Column:
    """The string at ``path``; null when missing, JSON null or not a string."""
    return as_text(get(v, path))


def integer_at(v: Column, path: str) -> Column:
    """The integral JSON number at ``path`` as BIGINT; quoted, fractional or missing gives null."""
    node = get(v, path)
    t = type_name(node)
    return F.when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(node, "$", "bigint"))


def number_at(v: Column, path: str) -> Column:
    """Any JSON number at ``path`` as DOUBLE; strings and other types give null."""
    node = get(v, path)
    t = type_name(node)
    numeric = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(node, "$", "double"))


def compact(v: Column) -> Column:
    """Compact JSON text of a VARIANT; object keys come out sorted."""
    return F.to_json(v)


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` to ``df``, each evaluated exactly once per row.

    The optimizer pushes a filter below a projection by copying the
    projected expression into the filter, so a filter on a field of a parsed
    document would parse the document twice: once to filter, once to
    project. Emitting the values from a one-element generator keeps them
    materialized: filters on them stop above the generator, which runs in the
    same codegen stage as the scan.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
