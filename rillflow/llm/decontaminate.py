"""Find benchmark passages in training documents, and remove them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.llm.text import ascii_lower, broadcast_within, materialize, whole_text

#: Characters between words: ASCII ones other than digits and letters (after lower-casing).
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), "")


def benchmark_windows(items: DataFrame, window: int = 13) -> DataFrame:
    """The distinct windows of ``window`` consecutive words of the items' texts.

    An item of fewer words, but not none, is one window. Returns words and
    item_ids (sorted as strings), one row per distinct window.
    """
    words = items.select(F.col("item_id").cast("string").alias("item"), words_of(whole_text()).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - window + 1))
    windows = words.filter(F.size("w") > 0).select("item", F.explode(
        F.transform(starts, lambda i: F.slice("w", i, window))).alias("words"))
    return windows.groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("item_ids"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5,
                  max_broadcast_bytes: int = 256 << 20) -> DataFrame:
    """Measure how much of each document consists of benchmark passages.

    Texts are compared as words: A-Z are lower-cased; digits, letters and all
    characters outside ASCII make words, the others part them. A document's word
    is hit if an occurrence of a window (:func:`benchmark_windows`) covers it.

    Any occurrence of a window of n words holds in full one run of (n + 1) // 2
    words that starts at a multiple of that length in the document. So only those
    runs of a document are hashed and looked up, in one scan, in a broadcast set
    of the windows' runs, and every hit is verified by comparing the windows word
    by word. If the benchmark's windows exceed ``max_broadcast_bytes``, the runs
    are shuffled to them instead.

    Returns per document: doc_id, text_key (a hash of the text), n_words, n_hit,
    n_items (items with occurring windows), items_sha256 (of their ids, sorted as
    strings and joined by commas) and contaminated (at least ``percent`` % of the
    words are hit, and one at least). A null or empty text has no words and isn't
    contaminated. Repeated rows are returned as often as they occur. Items without
    id count as occurring only for the words they hit. Other columns are ignored.
    """
    windows = materialize(benchmark_windows(items, window), "benchmark-windows")
    lengths = [r[0] for r in windows.select(F.size("words")).distinct().collect()]  # at most `window` values
    run = F.floor((F.size("words") + 1) / 2).cast("int")
    runs = materialize(
        windows.withColumn("run", run)
        .select("words", "item_ids", "run", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("run"))).alias("at"))
        .select(F.xxhash64("run", F.slice("words", F.col("at") + 1, F.col("run"))).alias("run_hash"), "words", "item_ids", "at"),
        "benchmark-runs")
    runs = broadcast_within(runs, max_broadcast_bytes)

    def looked_up(size: int) -> Column:
        """Place and hash of each run of ``size`` words that starts at a multiple of it."""
        last = F.size("w") - size + 1
        places = F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(size))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct(
            i.alias("place"), F.xxhash64(F.lit(size), F.slice("w", i, size)).alias("hash")))

    # Each document also has a row of its own, at place 0, that no window matches. Its hash only spreads these rows.
    document = F.array(F.struct(F.lit(0).alias("place"), F.xxhash64("doc_id", "text_key").alias("hash")))
    sizes = sorted({(n + 1) // 2 for n in lengths})
    rows = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_key"), words_of(whole_text()).alias("w"))
    found = (rows.select("doc_id", "text_key", "w", F.inline(F.concat(document, *map(looked_up, sizes))))
             .withColumn("first", F.greatest(F.lit(1), F.col("place") - window))
             .select("doc_id", "text_key", F.size("w").alias("n_words"), "place", "hash", "first",
                     F.when(F.col("place") > 0, F.slice("w", F.col("first"), 2 * window + 1)).alias("around"))
             .join(runs, (F.col("hash") == F.col("run_hash")) & (F.col("place") > 0), "left"))
    start = F.col("place") - F.col("at")
    is_document = F.col("place") == 0
    is_hit = F.col("run_hash").isNotNull() & (start >= 1) & (
        F.slice("around", F.greatest(F.lit(1), start - F.col("first") + 1), F.size("words")) == F.col("words"))
    hits = found.filter(is_document | is_hit).groupBy("doc_id", "text_key", "n_words").agg(
        F.sum(is_document.cast("int")).alias("copies"),
        F.sort_array(F.collect_set(F.when(~is_document, F.struct(
            start.alias("start"), (start + F.size("words")).alias("end"))))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"))

    # Spans lie in order of their start; each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda so_far, s: F.struct(
            F.greatest(so_far["end"], s["end"]).alias("end"),
            (so_far["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], so_far["end"]))).alias("n")))["n"]
    report = hits.withColumn("n_hit", covered.cast("long")).select(
        "doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"), "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)).alias("contaminated"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"))
    return report.drop("copy")


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5,
                         max_broadcast_bytes: int = 256 << 20) -> DataFrame:
    """``docs`` without the documents that :func:`contamination` finds contaminated, all else unchanged."""
    bad = materialize(contamination(docs, items, window, percent, max_broadcast_bytes).filter("contaminated")
                      .select(F.xxhash64("doc_id", "text_key").alias("bad")).distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", F.xxhash64(whole_text())).alias("key"))
    bad = broadcast_within(bad, max_broadcast_bytes)
    return rows.join(bad, F.col("key") == F.col("bad"), "left_anti").select("doc.*")
