"""Change-feed operators: decode, filter, flatten, count, compact, apply, capture.

A change record is a topic record whose key holds the row key and whose value
holds an envelope ``{"payload": {"op", "before", "after", "source", "ts_ms"}}``.
Deletes are followed by a tombstone (a record with a null value).

Per-key decisions ("the newest record per key wins") are written as
aggregates with ``max_by`` over an ordering struct rather than as windows: the
aggregate combines partially on the map side, so a hot key never has to be
held by one task. Where a record's predecessor matters, records are numbered
per key with the skew-safe ``sequence_within`` and joined on the number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions import json as J
from rillflow.functions.time import micros_to_wall_clock
from rillflow.operators.ordering import sequence_within
from rillflow.session import ensure_checkpoint_dir
from rillflow.schemas import (KEY_TYPE, PAYLOAD_TYPE, RECORD_ID, VISIT_COLUMNS, VISIT_KEY,
                              VISITS_TOPIC)

# Change kinds, decided in this order: tombstone, malformed, then by op.
INSERT, UPDATE, DELETE, OTHER = "insert", "update", "delete", "other"
TOMBSTONE, MALFORMED = "tombstone", "malformed"
OP_KINDS = {"c": INSERT, "u": UPDATE, "d": DELETE}
UPSERT_OPS = ["c", "u", "r"]


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per stored record, with the record id and ``columns`` (default: all).

    Rows equal in (topic, partition, offset) are verbatim copies, so a
    distinct over the id and the wanted columns removes exactly them. It runs
    as a hash aggregate on those columns only, so the scan still reads just
    what the job uses.
    """
    missing = [c for c in RECORD_ID if c not in records.columns]
    if missing:
        raise ValueError(f"records need their id columns, missing {missing}")
    wanted = list(RECORD_ID) + [c for c in (columns or records.columns) if c not in RECORD_ID]
    return records.select(*wanted).distinct()


def value_json(records_value: Column | None = None) -> Column:
    return J.parse((records_value if records_value is not None else F.col("record_value")).cast("string"))


def row_image(image: Column) -> Column:
    """Row image with visit_time converted from epoch microseconds; null stays null."""
    return F.when(image.isNotNull(), F.struct(
        image["visit_id"].alias("visit_id"),
        image["user_id"].alias("user_id"),
        image["visited_page"].alias("visited_page"),
        micros_to_wall_clock(image["visit_time"]).alias("visit_time"),
        image["device_type"].alias("device_type"),
        image["device_os"].alias("device_os"),
    ))


def kind_of(value: Column, payload: Column) -> Column:
    op = payload["op"]
    kind = F.when(value.isNull(), F.lit(TOMBSTONE)).when(payload.isNull(), F.lit(MALFORMED))
    for code, name in OP_KINDS.items():
        kind = kind.when(op == code, F.lit(name))
    return kind.otherwise(F.lit(OTHER))


def with_kind(records: DataFrame) -> DataFrame:
    """Add ``kind`` only; cheaper than a full decode when images are not needed."""
    parsed = J.computed_once(records, {"_v": value_json()})
    p = F.try_variant_get(F.col("_v"), "$.payload", "struct<op:string>")
    return parsed.withColumn("kind", kind_of(F.col("record_value"), p)).drop("_v")


def decode_records(records: DataFrame) -> DataFrame:
    """Decode key and value of every record, keeping the stored columns.

    Adds ``visit_id, visit_time`` (from the key payload), ``kind``, ``op``,
    ``before``, ``after`` (row images), ``lsn``, ``commit_ms`` (source.ts_ms),
    ``src_schema`` and ``src_table``. A value that is not a JSON object with an
    object ``payload`` is malformed; a null value is a tombstone. Key and value
    are parsed once per record, however the result is filtered later.
    """
    parsed = J.computed_once(records, {"_v": value_json(),
                                       "_kv": J.parse(F.col("record_key").cast("string"))})
    parsed = J.computed_once(parsed, {
        "_p": F.try_variant_get(F.col("_v"), "$.payload", PAYLOAD_TYPE),
        "_k": F.try_variant_get(F.col("_kv"), "$.payload", KEY_TYPE),
        "_lsn": J.integer_at(F.col("_v"), "$.payload.source.lsn"),
        "_commit": J.number_at(F.col("_v"), "$.payload.source.ts_ms")})
    p = F.col("_p")
    usable = F.col("record_value").isNotNull() & p.isNotNull()
    return parsed.select(
        *records.columns,
        F.col("_k.visit_id").alias("visit_id"),
        micros_to_wall_clock(F.col("_k.visit_time")).alias("visit_time"),
        kind_of(F.col("record_value"), p).alias("kind"),
        F.when(usable, p["op"]).alias("op"),
        F.when(usable, row_image(p["before"])).alias("before"),
        F.when(usable, row_image(p["after"])).alias("after"),
        F.when(usable, F.col("_lsn")).alias("lsn"),
        F.when(usable, F.col("_commit")).alias("commit_ms"),
        F.when(usable, p["source"]["schema"]).alias("src_schema"),
        F.when(usable, p["source"]["table"]).alias("src_table"),
    )


def parse_envelope(records: DataFrame) -> DataFrame:
    """The counter's partial view of each record: op and the after image's device type and OS.

    Each field is the JSON string found at its path, and null when the value is
    null or not JSON, lacks the payload wrapper or the field, or holds a
    non-string there.
    """
    parsed = J.computed_once(records, {"_v": value_json()})
    v = F.col("_v")
    return parsed.select(
        *[c for c in records.columns if c not in ("record_key", "record_value")],
        J.string_at(v, "$.payload.op").alias("op"),
        J.string_at(v, "$.payload.after.device_type").alias("device_type"),
        J.string_at(v, "$.payload.after.device_os").alias("device_os"),
    )


def filter_ops(envelopes: DataFrame, ops=("c",)) -> DataFrame:
    """Keep records whose op is exactly one of ``ops``."""
    return envelopes.where(F.col("op").isin(list(ops)))


def after_image(decoded: DataFrame, keep=()) -> DataFrame:
    """Flatten the after image of decoded records into the six visit columns (plus ``keep``)."""
    return decoded.select(*keep, *[F.col("after")[c].alias(c) for c in VISIT_COLUMNS])


def route_changes(decoded: DataFrame, include=("site_tracking",), prefix: str = "replica") -> DataFrame:
    """Keep records of the ``include`` schemas and name their topic ``prefix.schema.table``.

    Schema and table come from ``payload.source``; tombstones, malformed values
    and values without a source take them from the second and third parts of
    the record's topic; a topic without these names no schema, so its record is
    left out. The match is exact and case-sensitive.
    """
    parts = F.split(F.col("topic"), r"\.")
    schema = F.coalesce(F.col("src_schema"), F.get(parts, 1))
    table = F.coalesce(F.col("src_table"), F.get(parts, 2))
    return (decoded.where(schema.isin(list(include)))
            .withColumn("source_topic", F.col("topic"))
            .withColumn("topic", F.concat_ws(".", F.lit(prefix), schema, table)))


def insert_images(records: DataFrame) -> DataFrame:
    """After images of insert records (op exactly "c") flattened into visit columns.

    A null after image gives a row of nulls.
    """
    v = F.col("_v")
    after = F.try_variant_get(v, "$.payload.after", "struct<visit_id:string,user_id:int,"
                              "visited_page:string,visit_time:bigint,device_type:string,device_os:string>")
    keep = [c for c in records.columns if c not in ("record_key", "record_value")]
    return (J.computed_once(records, {"_v": value_json()})
            .select(*keep, J.string_at(v, "$.payload.op").alias("_op"), after.alias("_a"))
            .where(F.col("_op") == "c")
            .select(*keep,
                    F.col("_a.visit_id").alias("visit_id"),
                    F.col("_a.user_id").alias("user_id"),
                    F.col("_a.visited_page").alias("visited_page"),
                    micros_to_wall_clock(F.col("_a.visit_time")).alias("visit_time"),
                    F.col("_a.device_type").alias("device_type"),
                    F.col("_a.device_os").alias("device_os")))


def count_inserts(records: DataFrame, dims=("device_type", "device_os"), name: str = "n_inserts") -> DataFrame:
    """Count insert records per group of the after image; null is a group.

    The filter is folded into the aggregate (``count_if``), so each value is
    parsed once and the partial aggregate runs before the shuffle. Groups with
    no insert are dropped after the aggregate.
    """
    env = parse_envelope(records)
    is_insert = F.col("op") == "c"
    grouped = env.groupBy(*[F.when(is_insert, F.col(d)).alias(d) for d in dims])
    return grouped.agg(F.count_if(is_insert).alias(name)).where(F.col(name) > 0)


def count_by(rows: DataFrame, dims, name: str = "count") -> DataFrame:
    """Rows per group; null is a group of its own."""
    return rows.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------------------------
# Applying a feed to a table

def key_changes(decoded: DataFrame) -> DataFrame:
    """What a feed does to each row key, as a state that merges with those of other parts of the feed.

    Per key: ``place`` and ``d``, the record with the highest (partition, offset);
    ``moved`` and ``move_lsn``, whether an update moved the row to another key, and
    the highest lsn of those. Malformed records, other ops and upserts without an
    after image are skipped.
    """
    op = F.col("op")
    usable = decoded.where(
        F.col("visit_id").isNotNull() & F.col("visit_time").isNotNull()
        & ((F.col("kind") == TOMBSTONE) | (op == "d")
           | (op.isin(UPSERT_OPS) & F.col("after").isNotNull())))
    moved = ((op == "u") & F.col("before.visit_id").isNotNull() & F.col("before.visit_time").isNotNull()
             & ~(F.col("before.visit_id").eqNullSafe(F.col("visit_id"))
                 & F.col("before.visit_time").eqNullSafe(F.col("visit_time"))))

    def event(key: str, leaves: bool) -> Column:
        """What a record means for one of its keys: it leaves the key, or has a say in its last state."""
        place = F.struct("topic_partition", "record_offset")
        image = F.struct(F.col("kind").alias("kind"), op.alias("op"), F.col("lsn").alias("lsn"),
                         F.col("after").alias("after"))
        return F.struct(*[F.col(key + c).alias(c) for c in VISIT_KEY],
                        F.when(F.lit(not leaves), place).alias("place"), F.when(F.lit(not leaves), image).alias("d"),
                        F.when(F.lit(leaves), F.col("lsn")).alias("move_lsn"), F.lit(leaves).alias("moved"))

    return merge_key_changes(usable.select(F.inline(
        F.when(moved, F.array(event("", False), event("before.", True))).otherwise(F.array(event("", False))))))


def merge_key_changes(changes: DataFrame) -> DataFrame:
    """One state per row key from those of several parts of a feed, in any order."""
    return changes.groupBy(*VISIT_KEY).agg(
        F.max("place").alias("place"), F.max_by("d", "place").alias("d"), F.max("move_lsn").alias("move_lsn"),
        F.bool_or("moved").alias("moved"))


def final_images(changes: DataFrame) -> DataFrame:
    """``visit_id, visit_time, image`` for every touched key; ``image`` is null when the key ends up removed.

    The deciding record removes its key (a delete or tombstone) or upserts its after
    image. A move also removes the key it left, unless that key's deciding record
    has a higher lsn.
    """
    removed_by_move = F.col("moved") & ~F.coalesce(F.col("d.lsn") > F.col("move_lsn"), F.lit(False))
    live = F.col("d.op").isin(UPSERT_OPS) & ~removed_by_move
    return changes.select(*VISIT_KEY, F.when(live, F.col("d.after")).alias("image"))


def with_images(base: DataFrame, images: DataFrame) -> DataFrame:
    """Rows of ``base`` with every touched key replaced by its image; rows with a null key part stay."""
    untouched = base.join(images.select(*VISIT_KEY), VISIT_KEY, "left_anti")
    upserts = images.where(F.col("image").isNotNull()).select("image.*")
    return untouched.select(*VISIT_COLUMNS).unionByName(upserts.select(*VISIT_COLUMNS))


def apply_feed(base: DataFrame, decoded: DataFrame) -> DataFrame:
    """Rows of ``base`` after the decoded feed: untouched rows stay, touched keys take the feed's state.

    The keys' states are written once, with a reliable checkpoint, since both the
    removed and the new rows follow from them; so the feed is read once.
    """
    ensure_checkpoint_dir(base.sparkSession)
    return with_images(base, final_images(key_changes(decoded)).checkpoint())


def topic_changes(records: DataFrame, topic: str = VISITS_TOPIC) -> DataFrame:
    """Decoded records of one topic (copies are harmless to the per-key aggregates)."""
    return decode_records(records.where(F.col("topic") == topic))


# ---------------------------------------------------------------------------
# Compaction and re-send removal

def compact_log(records: DataFrame, keep_tombstones: bool = False) -> DataFrame:
    """Newest raw record per (topic, record_key bytes); a final tombstone drops the key.

    Values are never parsed. The newest record is found with ``max_by`` over
    (partition, offset), which aggregates partially before the shuffle.
    """
    newest = (records
              .groupBy("topic", "record_key")
              .agg(F.max_by(F.struct("topic_partition", "record_offset", "record_value"),
                            F.struct("topic_partition", "record_offset")).alias("n"))
              .select("topic", "record_key", "n.*"))
    if not keep_tombstones:
        newest = newest.where(F.col("record_value").isNotNull())
    return newest


def event_identity(decoded: DataFrame) -> Column:
    """True when the record is a change event with an op and a numeric lsn."""
    return (F.col("kind") != TOMBSTONE) & (F.col("kind") != MALFORMED) & F.col("op").isNotNull() & F.col("lsn").isNotNull()


def without_resends(decoded: DataFrame) -> DataFrame:
    """Drop connector re-sends: per (topic, record_key, op, lsn) only the lowest offset stays.

    ``decoded`` holds distinct records. Malformed records and records without
    an lsn all stay. A tombstone goes only when the previous record of its topic
    and key, by offset, is a delete that goes; one without its delete stays.

    No step orders a whole key in one task: the first copy of each event is
    a grouping aggregate, and "the previous record" is found by numbering
    each key's records with the skew-safe ``sequence_within`` and joining
    number n to number n - 1.
    """
    key = ["topic", "record_key"]
    by_offset = [F.col("topic_partition"), F.col("record_offset")]
    numbered = sequence_within(decoded, key, by_offset, name="_seq")
    ident = event_identity(numbered)
    event_cols = ["topic", "record_key", "op", "lsn"]
    firsts = (numbered.where(ident).groupBy(*event_cols)
              .agg(F.min(F.struct("topic_partition", "record_offset")).alias("_first")))
    marked = (numbered.join(firsts, event_cols, "left")
              .withColumn("_kept", ~ident | (F.struct("topic_partition", "record_offset") == F.col("_first"))))
    sent_again = (marked.where(~F.col("_kept") & (F.col("op") == "d"))
                  .select(*key, (F.col("_seq") + 1).alias("_seq")))
    tombs = marked.where(F.col("kind") == TOMBSTONE).join(sent_again, [*key, "_seq"], "left_anti")
    others = marked.where(F.col("_kept") & (F.col("kind") != TOMBSTONE))
    cols = decoded.columns
    return others.select(*cols).unionByName(tombs.select(*cols))


# ---------------------------------------------------------------------------
# Erasing users

def _unwrapped(v: Column) -> Column:
    """The ``payload`` of a document, or the document itself where that wrapper is missing."""
    return F.coalesce(J.get(v, "$.payload"), v)


def without_users(records: DataFrame, user_ids) -> DataFrame:
    """Records that neither hold a row image of the given users nor share a row key with one.

    The keys are taken from the before and after images of all records. So a user's
    tombstones, re-sent records and values that can't be parsed go as well, in
    every topic. Erasing the same users again changes nothing.
    """
    parsed = J.computed_once(records, {"_body": _unwrapped(value_json()),
                                       "_row": _unwrapped(J.parse(F.col("record_key").cast("string")))})

    def field(body: str, path: str, kind: str) -> Column:
        return F.try_variant_get(F.col(body), path, kind)

    images = F.array(*[F.struct(field("_body", f"$.{side}.user_id", "bigint").alias("user_id"),
                                field("_body", f"$.{side}.visit_id", "string").alias("visit_id"),
                                field("_body", f"$.{side}.visit_time", "bigint").alias("visit_time"))
                       for side in ("before", "after")])
    ids = [int(i) for i in user_ids]
    parsed = J.computed_once(parsed, {"_images": F.filter(images, lambda image: image["user_id"].isin(ids)),
                                      "_id": field("_row", "$.visit_id", "string"),
                                      "_time": field("_row", "$.visit_time", "bigint")})
    erased = (parsed.select(F.explode("_images").alias("image"))
              .select(F.col("image.visit_id").alias("_id"), F.col("image.visit_time").alias("_time")).distinct())
    return parsed.where(F.size("_images") == 0).join(erased, ["_id", "_time"], "left_anti").select(*records.columns)


# ---------------------------------------------------------------------------
# Net changes between two snapshots

def _image(cols=VISIT_COLUMNS) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def capture_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Net row-level changes that turn snapshot ``old`` into ``new``.

    Per key (visit_id, visit_time; null matches null): nothing when the row sets
    are equal; inserts when the key is new; deletes and one tombstone when it is
    gone; one update when both sides hold exactly one row; otherwise deletes of
    the old-only rows and inserts of the new-only rows.

    Rows are matched by a grouping aggregate on all columns and keys are sized by
    a second aggregate, so a key shared by very many rows is never collected.
    """
    # grouping on every column both removes repeated rows and tells which side holds each row
    old_d = old.select(*VISIT_COLUMNS)
    new_d = new.select(*VISIT_COLUMNS)
    rows = (old_d.withColumn("_o", F.lit(1)).withColumn("_n", F.lit(0))
            .unionByName(new_d.withColumn("_o", F.lit(0)).withColumn("_n", F.lit(1)))
            .groupBy(*VISIT_COLUMNS)
            .agg(F.max("_o").alias("in_old"), F.max("_n").alias("in_new")))
    stats = (rows.groupBy(*VISIT_KEY)
             .agg(F.sum("in_old").alias("n_old"), F.sum("in_new").alias("n_new"),
                  F.sum(F.col("in_old") * F.col("in_new")).alias("n_both")))
    changed = stats.where(~((F.col("n_old") == F.col("n_new")) & (F.col("n_new") == F.col("n_both"))))
    key_match = ((rows["visit_id"] == changed["visit_id"])
                 & rows["visit_time"].eqNullSafe(changed["visit_time"]))
    tagged = rows.join(changed, key_match).select(
        rows["*"], changed["n_old"], changed["n_new"])
    single = (F.col("n_old") == 1) & (F.col("n_new") == 1)
    row = _image()
    null_image = F.lit(None).cast(old_d.select(row.alias("r")).schema["r"].dataType)
    inserts = tagged.where(~single & (F.col("in_new") == 1) & (F.col("in_old") == 0)).select(
        "visit_id", "visit_time", F.lit("c").alias("op"), null_image.alias("before"), row.alias("after"))
    deletes = tagged.where(~single & (F.col("in_old") == 1) & (F.col("in_new") == 0)).select(
        "visit_id", "visit_time", F.lit("d").alias("op"), row.alias("before"), null_image.alias("after"))
    updates = (tagged.where(single)
               .groupBy(*VISIT_KEY)
               .agg(F.max(F.when(F.col("in_old") == 1, row)).alias("before"),
                    F.max(F.when(F.col("in_new") == 1, row)).alias("after"))
               .select("visit_id", "visit_time", F.lit("u").alias("op"), "before", "after"))
    tombstones = changed.where(F.col("n_new") == 0).select(
        "visit_id", "visit_time", F.lit(None).cast("string").alias("op"),
        null_image.alias("before"), null_image.alias("after"))
    return inserts.unionByName(deletes).unionByName(updates).unionByName(tombstones)


def apply_snapshot_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """``old`` minus the before images of d and u, plus the after images of c and u, as a set."""
    removed = changes.where(F.col("op").isin("d", "u")).select("before.*")
    added = changes.where(F.col("op").isin("c", "u")).select("after.*")
    return old.select(*VISIT_COLUMNS).subtract(removed).unionByName(added).distinct()


# ---------------------------------------------------------------------------
# Key moves

def key_moves(decoded: DataFrame) -> DataFrame:
    """Edges from a before key to an after key, one per source key (highest lsn wins)."""
    moves = decoded.where(
        (F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull()
        & ~(F.col("before.visit_id").eqNullSafe(F.col("after.visit_id"))
            & F.col("before.visit_time").eqNullSafe(F.col("after.visit_time"))))
    return (moves.groupBy(F.col("before.visit_id").alias("visit_id"),
                          F.col("before.visit_time").alias("visit_time"))
            .agg(F.max_by(F.struct(F.col("after.visit_id").alias("to_id"),
                                   F.col("after.visit_time").alias("to_time")),
                          F.struct("lsn", "topic_partition", "record_offset")).alias("e"))
            .select("visit_id", "visit_time", "e.to_id", "e.to_time"))


def _doubled(paths: DataFrame, longest: int) -> DataFrame:
    """Extend paths (a, b, hops, least) by the path from where they end, until none can go on.

    Every round doubles the length covered. Paths that still go on after
    ``longest`` hops run in a cycle and stay somewhere on it. ``least`` is the
    smallest key on the way.
    """
    covered = 1
    while True:
        onward = paths.select(F.col("a").alias("b"), F.col("b").alias("_b"), F.col("hops").alias("_hops"),
                              F.col("least").alias("_least"))
        paths = paths.join(onward, "b", "left").select(
            "a", F.coalesce("_b", "b").alias("b"), (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
            F.least("least", "_least").alias("least"), F.col("_b").isNotNull().alias("_on")).checkpoint()
        going, covered = paths.where("_on").count(), covered * 2
        paths = paths.drop("_on")
        if not going or covered > longest:
            return paths


def follow_moves(edges: DataFrame) -> DataFrame:
    """From every key with an outgoing move, the key its chain of moves ends at, and the hops taken.

    A chain that runs into a cycle ends before a key would repeat. Chains are
    followed by doubling: each round joins every path with the one that starts at
    its end, so rounds grow with the logarithm of the longest chain. Cycles are
    then measured apart, and the chains that lead into them end one step before
    the key at which they entered.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    key = F.struct(F.col("visit_id").alias("visit_id"), F.col("visit_time").alias("visit_time"))
    to = F.struct(F.col("to_id").alias("visit_id"), F.col("to_time").alias("visit_time"))
    steps = edges.select(key.alias("a"), to.alias("b"), F.lit(1).cast("long").alias("hops"), key.alias("least")).checkpoint()
    longest = steps.count()
    paths = _doubled(steps, longest)
    # What still leads on after as many hops as there are keys has reached a cycle.
    on_cycle = paths.join(steps.select(F.col("a").alias("b")), "b", "left_semi").select(F.col("b").alias("a")).distinct()
    on_cycle = on_cycle.checkpoint()
    ends = paths.select("a", "b", "hops")
    if not on_cycle.isEmpty():
        ring = steps.join(on_cycle, "a", "left_semi")
        cycles = _doubled(ring, longest).select("a", "least")
        cycles = cycles.join(cycles.groupBy("least").agg(F.count(F.lit(1)).alias("length")), "least")
        before = ring.select(F.col("b").alias("entry"), F.col("a").alias("last"))
        entered = _doubled(steps.join(on_cycle, "a", "left_anti"), longest).select("a", F.col("b").alias("entry"), "hops")
        entered = entered.unionByName(on_cycle.select("a", F.col("a").alias("entry"), F.lit(0).cast("long").alias("hops")))
        around = (entered.join(before, "entry").join(cycles.select(F.col("a").alias("entry"), "length"), "entry")
                  .select("a", F.col("last").alias("b"), (F.col("hops") + F.col("length") - 1).alias("hops")))
        ends = ends.join(around.select("a"), "a", "left_anti").unionByName(around)
    return ends.select("a.visit_id", "a.visit_time", F.col("b.visit_id").alias("final_visit_id"),
                       F.col("b.visit_time").alias("final_visit_time"), F.col("hops").cast("int").alias("hops"))
