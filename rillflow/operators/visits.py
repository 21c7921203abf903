"""Operators on page-visit rows: constraint checks, the source workload, device-type model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.ordering import with_next
from rillflow.schemas import DEVICE_TYPES, VISIT_COLUMNS, VISIT_KEY

# Maximum lengths, in characters, of the source table's bounded text columns.
MAX_LENGTHS = {"visit_id": 40, "visited_page": 20, "device_os": 100}


def _all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def repeated_keys(rows: DataFrame) -> DataFrame:
    """The non-null keys that several rows share, counted with partial sums."""
    keys = rows.where(_all_not_null(VISIT_KEY)).groupBy(*VISIT_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return keys.where(F.col("_n") > 1).select(*VISIT_KEY, F.lit(True).alias("_dup"))


def validate_rows(rows: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Every row with ``violations``: the sorted codes of the rules it breaks.

    Codes: ``null_<column>``, ``bad_device_type`` (non-null and not exactly one
    of the enum values), ``long_<column>`` (length in characters above its
    bound) and ``duplicate_key`` (another row shares a non-null key). Duplicate
    keys (``repeated``, by default those of ``rows``) are joined back, so a hot key is
    never windowed in one task.
    """
    joined = rows.join(repeated_keys(rows) if repeated is None else repeated, VISIT_KEY, "left")
    codes = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in VISIT_COLUMNS]
    codes.append(F.when(F.col("device_type").isNotNull() & ~F.col("device_type").isin(DEVICE_TYPES),
                        F.lit("bad_device_type")))
    codes += [F.when(F.length(c) > n, F.lit(f"long_{c}")) for c, n in MAX_LENGTHS.items()]
    codes.append(F.when(F.col("_dup"), F.lit("duplicate_key")))
    return joined.select(*VISIT_COLUMNS, F.array_sort(F.array_compact(F.array(*codes))).alias("violations"))


def mutate_table(df: DataFrame, insert: DataFrame | None = None,
                 update: tuple[Column, dict] | None = None, delete: Column | None = None) -> DataFrame:
    """Append rows, then set columns where a predicate holds, then delete where a predicate holds.

    A predicate that is null (its column is null) neither updates nor deletes.
    """
    out = df.select(*VISIT_COLUMNS)
    if insert is not None:
        out = out.unionByName(insert.select(*VISIT_COLUMNS))
    if update is not None:
        predicate, assignments = update
        hit = F.coalesce(predicate, F.lit(False))
        out = out.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                           else F.col(c) for c in VISIT_COLUMNS])
    if delete is not None:
        out = out.where(~F.coalesce(delete, F.lit(False)))
    return out


# --- visits and their pages ----------------------------------------------------------

def summarize_visits(rows: DataFrame) -> DataFrame:
    """Per visit: number of rows, first and last time, and the pages it entered and left by.

    Of several rows at the first or last time, the smallest page that isn't null
    counts. Rows without a time count as views only.
    """
    time, page = F.col("visit_time"), F.col("visited_page")
    since = F.timestamp_diff("MICROSECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), time)

    def page_at_least(key: Column) -> Column:
        return F.min(F.when(time.isNotNull(), F.struct(key.alias("key"), page.isNull().alias("none"), page.alias("page"))))

    return rows.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("n_views"), F.min(time).alias("started_at"), F.max(time).alias("ended_at"),
        page_at_least(since)["page"].alias("entry_page"), page_at_least(-since)["page"].alias("exit_page"))


def page_steps(rows: DataFrame) -> DataFrame:
    """Steps from one page to the next within a visit, and the visits that made them.

    Views are ordered by time, then page; rows equal in both are one view, and rows
    without a time or page are left out. A visit of any length is followed across
    tasks.
    """
    views = rows.select("visit_id", "visit_time", "visited_page").dropna(subset=["visit_time", "visited_page"]).distinct()
    steps = with_next(views, ["visit_id"], ["visit_time", "visited_page"], ["visited_page"]).where(F.col("next").isNotNull())
    return steps.groupBy(F.col("visited_page").alias("from_page"), F.col("next.visited_page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("n_steps"), F.count_distinct("visit_id").alias("n_visits"))


def weekly_retention(rows: DataFrame) -> DataFrame:
    """Users by the week they were first active in, and how many of them were active in each later week.

    Weeks begin on Monday. Rows without a user or time are left out. What is gathered
    per user is the set of its weeks, which the calendar bounds, however many rows it has.
    """
    active = rows.dropna(subset=["user_id", "visit_time"]).select(
        "user_id", F.trunc(F.col("visit_time").cast("date"), "week").alias("week"))
    users = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    weeks = users.select("cohort_week", F.explode("weeks").alias("week"))
    after = (F.date_diff("week", "cohort_week") / 7).cast("int")
    return weeks.groupBy("cohort_week", after.alias("weeks_after")).agg(F.count(F.lit(1)).alias("n_users"))


# --- comparing two copies of the table ----------------------------------------------

def audit_copy(copy: DataFrame, original: DataFrame) -> DataFrame:
    """Keys at which a copy of the table and the original hold different sets of rows.

    ``status`` is ``missing`` (from the copy), ``extra`` (only in the copy) or
    ``differs``; then ``differing_columns`` names the columns whose values differ.
    Nulls are values. Sets are compared by aggregates over (key, column, value), so a
    key shared by very many rows is never gathered.
    """
    in_copy, in_original = F.col("in_copy"), F.col("in_original")
    rows = (copy.select(*VISIT_COLUMNS, F.lit(True).alias("in_copy"), F.lit(False).alias("in_original"))
            .unionByName(original.select(*VISIT_COLUMNS, F.lit(False).alias("in_copy"), F.lit(True).alias("in_original")))
            .groupBy(*VISIT_COLUMNS).agg(F.bool_or("in_copy").alias("in_copy"), F.bool_or("in_original").alias("in_original")))
    both = [F.bool_or("in_copy").alias("in_copy"), F.bool_or("in_original").alias("in_original")]
    keys = rows.groupBy(*VISIT_KEY).agg(*both, F.bool_or(in_copy != in_original).alias("differs")).where("differs")
    status = F.when(~in_copy, "missing").when(~in_original, "extra").otherwise("differs")
    keys = keys.select(*VISIT_KEY, status.alias("status"))
    wanted = keys.where("status = 'differs'").select(*[F.col(c).alias(f"_{c}") for c in VISIT_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VISIT_KEY]
    columns = sorted(set(VISIT_COLUMNS) - set(VISIT_KEY))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns]))
    unequal = (rows.join(wanted, same, "left_semi").select(*VISIT_KEY, "in_copy", "in_original", values.alias("v"))
               .groupBy(*VISIT_KEY, "v").agg(*both).where(in_copy != in_original)
               .groupBy(*VISIT_KEY).agg(F.array_sort(F.collect_set("v.name")).alias("differing_columns")))
    unequal = unequal.withColumnsRenamed({c: f"_{c}" for c in VISIT_KEY})
    none = F.array().cast("array<string>")
    return keys.join(unequal, same, "left").select(
        *VISIT_KEY, "status", F.coalesce("differing_columns", none).alias("differing_columns"))


# --- device-type model -------------------------------------------------------------

def normalized_os(col: Column) -> Column:
    """device_os with non-breaking spaces turned into spaces and outer spaces trimmed."""
    return F.trim(F.regexp_replace(col, "\\u00a0", " "))


def os_family(col: Column) -> Column:
    """First word of the normalized OS, lower-cased (``ios``, ``android``, ``windows`` ...)."""
    return F.lower(F.split(normalized_os(col), " ").getItem(0))


def fit_device_type_model(train: DataFrame) -> dict[str, DataFrame]:
    """Majority device type per normalized OS, per OS family, and overall.

    Training rows are those whose device_type is exactly one of the enum
    values. The model is two aggregate tables plus the overall majority label
    (one value); prediction backs off from the exact OS to its family to the
    overall majority.
    """
    labelled = train.where(F.col("device_type").isin(DEVICE_TYPES)).withColumn("label", F.col("device_type"))

    def majority(feature: Column, name: str) -> DataFrame:
        counts = labelled.groupBy(feature.alias(name), "label").agg(F.count(F.lit(1)).alias("n"))
        # ties between labels go to the alphabetically last one, so the model is deterministic
        return counts.groupBy(name).agg(F.max_by("label", F.struct("n", "label")).alias(f"{name}_label"))

    by_os = majority(normalized_os(F.col("device_os")), "os")
    by_family = majority(os_family(F.col("device_os")), "family")
    overall = (labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
               .agg(F.max_by("label", F.struct("n", "label")).alias("overall_label")).first())
    fallback = overall["overall_label"] if overall and overall["overall_label"] else DEVICE_TYPES[0]
    return {"os": by_os, "family": by_family, "overall": fallback}


def rows_needing_device_type(rows: DataFrame) -> DataFrame:
    """Rows whose device_type is null or not one of the enum values; repeats kept."""
    return rows.where(F.col("device_type").isNull() | ~F.col("device_type").isin(DEVICE_TYPES))


def predict_device_type(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """``visit_id, visit_time, device_os, predicted_device_type`` for every row."""
    keyed = rows.select("visit_id", "visit_time", "device_os",
                        normalized_os(F.col("device_os")).alias("os"),
                        os_family(F.col("device_os")).alias("family"))
    scored = keyed.join(model["os"], "os", "left").join(model["family"], "family", "left")
    predicted = F.coalesce("os_label", "family_label", F.lit(model["overall"]))
    return scored.select("visit_id", "visit_time", "device_os", predicted.alias("predicted_device_type"))
