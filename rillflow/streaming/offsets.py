"""Drop copies of stored records from a stream, remembering one bit per offset."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillflow.session import ship_package

#: Offsets of a topic partition that share a bitmap (4 KB).
BLOCK = 32_768


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = np.zeros(BLOCK, bool)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)).astype(bool)
    for rows in batches:
        at = (rows["record_offset"] % BLOCK).to_numpy()
        new = ~seen[at] & ~pd.Series(at).duplicated().to_numpy()
        seen[at] = True
        yield rows[new].drop(columns="block")
    state.update((np.packbits(seen).tobytes(),))


def first_copies(records: DataFrame) -> DataFrame:
    """Each record of a stream once, by topic, partition and offset.

    A topic partition's offsets are remembered as bitmaps, one for every ``BLOCK`` of
    them, so the state grows by a bit per record and a busy partition is spread over
    tasks. Select the needed columns first: all of them pass through Python.
    """
    ship_package(records.sparkSession)
    blocks = records.withColumn("block", F.expr(f"record_offset div {BLOCK}"))
    return blocks.groupBy("topic", "topic_partition", "block").applyInPandasWithState(
        _unseen, outputStructType=records.schema, stateStructType="seen binary", outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout)
