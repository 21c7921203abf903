"""Line de-duplication: which lines of each document repeat, as run-length bitmaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.text import ascii_lower, materialize, whole_text

#: Stripped from both ends of a line before lines are compared.
BLANKS = " \t\n\x0b\f\r"
#: A line's key: 128 bits of hash.
KEY = ["high", "low"]


def _place(docs: DataFrame) -> list[Column]:
    """Where each row of a stored table lies."""
    stored = docs.metadataColumn("_metadata")
    return [F.xxhash64(stored["file_path"]).alias("file"), stored["row_index"].alias("row")]


def _lines() -> Column:
    return F.split(whole_text(), "\n")


def line_bitmaps(docs: DataFrame, min_docs: int = 2, keep_first: bool = True, min_chars: int = 1,
                 heavy: int = 1000, tracked: int = 8192) -> DataFrame:
    """Say for each document which of its lines stay when repeated lines go.

    ``docs`` is a Parquet table as it was read, with doc_id and text. Texts are
    split at newlines; a null or empty text is one empty line. Lines are equal when
    they are identical without the white space at their ends and with A-Z
    lower-cased. Lines of at least ``min_chars`` characters that are found in at
    least ``min_docs`` documents go. With ``keep_first`` the first one stays, in the
    order of doc_id (none first), then of the rows' places, then within the text.

    Hashes of lines, not texts, are range-partitioned and sorted by document and
    position, and each key's lines are judged as they stream by. The ``heavy`` most
    frequent keys, found by a summary of ``tracked`` counters, are counted with
    partial sums instead and judged where they lie, so no task gets a large part
    of all lines.

    Returns one row per document: file and row (its place), doc_id, n_lines,
    n_dropped, and kept, the bitmap of kept lines in run-length form: start and
    length of each run of lines that stay. Rows that repeat are documents of their
    own. An empty table gives an empty result; other columns are ignored.
    """
    lines = docs.select(*_place(docs), "doc_id", F.posexplode(_lines()).alias("line_no", "line"))
    key = ascii_lower(F.btrim("line", F.lit(BLANKS)))
    lines = lines.select("file", "row", "doc_id", "line_no", key.alias("key")).filter(F.char_length("key") >= min_chars)
    lines = materialize(lines.select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"),
                                     "doc_id", "file", "row", "line_no"), "lines")
    at = F.struct("doc_id", "file", "row", "line_no")

    frequent = lines.agg(F.expr(f"approx_top_k(high, {heavy}, {tracked})").alias("top")).select(F.inline("top"))
    frequent = frequent.filter(F.col("count") >= min_docs).select(F.col("item").alias("high"))
    counted = materialize(lines.join(F.broadcast(frequent), "high").groupBy(*KEY).agg(
        F.count_distinct("file", "row").alias("docs"), F.min(at).alias("first")), "frequent-lines")
    settled = lines.join(F.broadcast(counted), KEY).withColumn("is_first", at == F.col("first")).drop("first")

    same_key = Window.partitionBy(*KEY)
    stream = same_key.orderBy("doc_id", "file", "row", "line_no")
    new_doc = F.lag("row").over(stream).isNull() | (F.lag("row").over(stream) != F.col("row")) | (
        F.lag("file").over(stream) != F.col("file"))
    others = (lines.join(F.broadcast(counted.select(*KEY)), KEY, "left_anti").repartitionByRange(*KEY)
              .withColumns({"new_doc": new_doc, "is_first": F.row_number().over(stream) == 1})
              .withColumn("docs", F.count_if("new_doc").over(same_key)).drop("new_doc"))

    repeated = settled.unionByName(others).filter(F.col("docs") >= min_docs)
    if keep_first:
        repeated = repeated.filter(~F.col("is_first"))
    dropped = repeated.groupBy("file", "row").agg(F.array_sort(F.collect_list("line_no")).alias("dropped"))

    sizes = docs.select(*_place(docs), "doc_id", F.size(_lines()).alias("n_lines"))
    cuts = F.concat(F.array(F.lit(-1)), F.coalesce("dropped", F.array().cast("array<int>")), F.array("n_lines"))
    found = sizes.join(dropped, ["file", "row"], "left").withColumn("cuts", cuts)
    between = F.transform("cuts", lambda cut, i: F.struct(
        (cut + 1).alias("start"), (F.coalesce(F.get("cuts", i + 1), cut) - cut - 1).alias("length")))
    return found.select("file", "row", "doc_id", F.col("n_lines").cast("long").alias("n_lines"),
                        (F.size("cuts") - 2).cast("long").alias("n_dropped"),
                        F.filter(between, lambda run: run["length"] > 0).alias("kept"))


def without_dropped_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Cut the lines from the texts of ``docs``, the table that ``bitmaps`` were made from.

    All rows and columns stay; n_lines and n_dropped are added, or replaced. A text
    that loses all its lines becomes empty, and one that loses none stays as it is.
    """
    rows = docs.select(F.struct("*").alias("doc"), *_place(docs)).join(bitmaps.drop("doc_id"), ["file", "row"])
    rows = rows.withColumn("lines", F.when(F.col("n_dropped") > 0, F.split("doc.text", "\n")))
    left = F.flatten(F.transform("kept", lambda run: F.slice("lines", run["start"] + 1, run["length"])))
    text = F.when(F.col("n_dropped") > 0, F.array_join(left, "\n")).otherwise(F.col("doc.text"))
    return rows.select(F.col("doc").withField("text", text).withField("n_lines", F.col("n_lines"))
                       .withField("n_dropped", F.col("n_dropped")).alias("doc")).select("doc.*")
