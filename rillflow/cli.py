"""Command line: list the jobs, or run one over a folder of tables.

    python -m rillflow.cli list
    python -m rillflow.cli run insert_counter_batch /data/tables --show 20
    python -m rillflow.cli run apply_changes /data/tables --out /data/visits_rebuilt

Or start a stream, from its own source to its own sink:

    python -m rillflow.cli stream insert_counter broker:9092 console --format kafka --checkpoint /data/checkpoints/counter
    python -m rillflow.cli stream replay_spool "/data/spool/topic=clicks" /data/sent --topic clicks --checkpoint /data/checkpoints/replay
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillflow.plans import changes, clicks, gateway, snapshots, spool
from rillflow.schemas import VISITS_TOPIC
from rillflow.session import get_session
from rillflow.streaming import archive, counters, gateway as gateway_streams, replay, replica, views
from rillflow.streaming.common import drain

MODULES = [changes, snapshots, gateway, clicks, spool, counters, archive, replica, views, gateway_streams]


def jobs() -> dict[str, Callable]:
    """Every public job function of the plan and streaming modules: those taking ``(spark, root)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def start_stream(args: argparse.Namespace, spark: SparkSession) -> StreamingQuery:
    """Start the stream that the arguments name."""
    trigger = args.every or "availableNow"
    if args.job == "insert_counter":
        return counters.start_insert_counter(spark, args.source, args.checkpoint, args.sink, args.topic or VISITS_TOPIC,
                                             fmt=args.format, trigger=trigger)
    if args.job == "change_archive":
        return archive.start_change_archive(spark, args.source, args.sink, args.checkpoint, fmt=args.format, trigger=trigger)
    return replay.start_spool_replay(spark, args.source, args.topic, args.sink, args.checkpoint,
                                     args.rejects or f"{args.checkpoint.rstrip('/')}-rejects", fmt=args.format, trigger=trigger)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rillflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the input tables as <name>.parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    stream = sub.add_parser("stream", help="start a stream")
    stream.add_argument("job", choices=["insert_counter", "change_archive", "replay_spool"])
    stream.add_argument("source", help="broker addresses, or a folder: of a topic's Parquet files, or of spool files")
    stream.add_argument("sink", help="a folder; for replay_spool also broker addresses, for insert_counter also 'console'")
    stream.add_argument("--topic", help="the topic to read, or to replay to")
    stream.add_argument("--format", choices=["kafka", "parquet"], default="parquet", help="how the topic is stored")
    stream.add_argument("--checkpoint", required=True, help="shared folder that remembers what was read")
    stream.add_argument("--rejects", help="folder for spool lines that can't be sent; default: beside the checkpoint")
    stream.add_argument("--every", help="keep running, with a micro-batch at this interval, e.g. '10 seconds'; "
                                        "default: read what is there and stop")
    stream.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    if args.command == "stream":
        if args.job == "replay_spool" and not args.topic:
            parser.error("replay_spool needs --topic")
        drain(start_stream(args, get_session(app=f"rillflow-{args.job}", master=args.master)))
        return
    catalog = jobs()
    if args.command == "list":
        for name in sorted(catalog):
            doc = (inspect.getdoc(catalog[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = get_session(app=f"rillflow-{args.job}", master=args.master)
    result = catalog[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
