"""Batch jobs over exports of the page-visit table (``visit_dump_old``, ``visit_dump_new``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import cdc
from rillflow.operators import visits as V
from rillflow.plans.outputs import write_table
from rillflow.schemas import VISIT_COLUMNS
from rillflow.session import work_dir
from rillflow.sources.exports import read_differing, store_export
from rillflow.sources.tables import read_table


def capture_changes(spark: SparkSession, root: str) -> DataFrame:
    """Net insert, update and delete events (with tombstones) that turn the old export into the new one."""
    old = read_table(spark, root, "visit_dump_old")
    new = read_table(spark, root, "visit_dump_new")
    return cdc.capture_changes(old, new)


def capture_stored_changes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The same changes from exports stored by day: days with equal digests are skipped.

    Each export is stored once, when it is taken; comparing it with the next one then
    reads the days that differ.
    """
    store = store or work_dir(spark, "exports")
    exports = {name: f"{store}/{name}" for name in ("visit_dump_old", "visit_dump_new")}
    for name, path in exports.items():
        store_export(read_table(spark, root, name), path)
    return cdc.capture_changes(*read_differing(spark, *exports.values()))


def snapshot_diff_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Rows where the old export plus its captured changes differs from the new export (none when correct)."""
    old = read_table(spark, root, "visit_dump_old").distinct()
    new = read_table(spark, root, "visit_dump_new").select(*VISIT_COLUMNS).distinct()
    result = cdc.apply_snapshot_changes(old, cdc.capture_changes(old, new))
    missing = new.subtract(result).select(F.lit("missing").alias("side"), *VISIT_COLUMNS)
    extra = result.subtract(new).select(F.lit("extra").alias("side"), *VISIT_COLUMNS)
    return missing.unionByName(extra)


def validate_visits(spark: SparkSession, root: str, table: str = "visit_dump_old") -> DataFrame:
    """Every row of an export with the sorted list of source-table rules it breaks."""
    return V.validate_rows(read_table(spark, root, table))


def quarantine_invalid_visits(spark: SparkSession, root: str, table: str = "visit_dump_new",
                              path: str | None = None) -> DataFrame:
    """Split an export into a clean table and a quarantine table; returns the quarantine.

    One write makes both, as the folders ``state=clean`` and ``state=quarantine`` of
    ``path``. Rows are counted as they are read and written, and the job fails if
    any is missing.
    """
    source = read_table(spark, root, table)
    read, written = Observation(), Observation()
    rows = source.observe(read, F.count(F.lit(1)).alias("rows"))
    state = F.when(F.size("violations") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    checked = V.validate_rows(rows, V.repeated_keys(source)).withColumn("state", state)
    split = write_table(checked.observe(written, F.count(F.lit(1)).alias("rows")), "visits_by_state", path, ["state"])
    # A task that ran again may have been observed twice, so a difference is settled by counting.
    if read.get["rows"] != written.get["rows"] and source.count() != split.count():
        raise RuntimeError(f"the split has {split.count()} rows, its input {source.count()}")
    return split.where(F.col("state") == "quarantine").drop("state")


def mutate_visits(spark: SparkSession, root: str, update_visit_id: str = "crawl-session-0000-aa17",
                  new_device_os: str = "Ubuntu 24.04 LTS", delete_user_id: int = 1) -> DataFrame:
    """The source workload: append the new export, update one visit's OS, delete one user's rows."""
    old = read_table(spark, root, "visit_dump_old")
    batch = read_table(spark, root, "visit_dump_new")
    return V.mutate_table(old, insert=batch,
                          update=(F.col("visit_id") == update_visit_id, {"device_os": F.lit(new_device_os)}),
                          delete=F.col("user_id") == delete_user_id)


def device_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fill in missing or invalid device types of the new export from a model learned on clean old rows."""
    train = read_table(spark, root, "visit_dump_old").distinct()
    scored = read_table(spark, root, "visit_dump_new")
    model = V.fit_device_type_model(train)
    return V.predict_device_type(model, V.rows_needing_device_type(scored))
