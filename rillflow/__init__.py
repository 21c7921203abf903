"""rillflow: click ingestion and change-data-capture analytics on Spark.

The package rebuilds two real-time ingestion flows as Spark jobs:

* click ingestion with a file fallback: page views are encoded as click
  messages, batched per client key, published through a gateway, reconciled
  against broker acknowledgements, spooled to JSON-lines files when delivery
  fails, and replayed from the spool in per-key event-time order;
* change data capture: row-level change records of a page-visit table are
  decoded, counted, compacted, deduplicated and applied to snapshots, in batch
  and as Structured Streaming jobs with checkpointed state.

Layout: ``sources`` reads and writes tables, topics and spool files;
``functions`` holds column-expression helpers; ``operators`` holds the
DataFrame -> DataFrame building blocks; ``plans`` composes them into the
named batch jobs; ``streaming`` holds the Structured Streaming jobs; ``cli``
lists and runs jobs from the command line.
"""

__version__ = "0.1.0"
