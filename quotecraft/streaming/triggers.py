"""The ready gate as a stream: one signal whenever every required feed has loaded since the last.

The gate's state is one small record per feed, kept by Spark in the checkpoint
together with what has been read. A restart goes on from there, so no signal is
lost and none is given twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FEEDS = ("bitcoin", "gold")


class ReadyGate:
    """Counts the updates of every feed until all have one, then starts anew."""

    def __init__(self, feeds: int, runs: int = 0, pending: list[int] | None = None, last: list[int] | None = None):
        self.runs, self.pending = runs, pending or [0] * feeds
        self.last = last or [np.iinfo("int64").min] * feeds

    def take(self, feed: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, ...]]:
        """``run_number, instant, updates per feed`` of every signal that these updates complete.

        An update is one instant of one feed; instants that a feed has already
        passed are repeats. Feeds that load at the same instant count together.
        """
        order = np.lexsort((feed, at))
        times = at[order].tolist()
        for i, (f, t) in enumerate(zip(feed[order].tolist(), times, strict=True)):
            if t > self.last[f]:
                self.last[f] = t
                self.pending[f] += 1
            if all(self.pending) and (i + 1 == len(times) or times[i + 1] > t):
                self.runs += 1
                yield self.runs, t, *self.pending
                self.pending = [0] * len(self.pending)


def transform_triggers(loads: DataFrame, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    """``run_number, triggered_at`` and ``<feed>_updates`` for every transform run that is due.

    ``loads`` is a stream of ``feed`` and ``loaded_at``, in order of time from
    one micro-batch to the next. Every task first drops the instants that it has
    seen, so the gate gets at most one row per task, feed and instant, however
    many rows are loaded. Null times and other feeds are ignored.
    """
    n = len(feeds)

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = pd.DataFrame({"feed": [], "at": []}, dtype="int64")
        for batch in batches:
            seen = pd.concat([seen, batch.drop_duplicates()]).drop_duplicates()
        yield seen

    def gate(_, updates: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        runs, pending, last = state.get if state.exists else (0, None, None)
        own = ReadyGate(n, runs, pending and list(pending), last and list(last))
        new = pd.concat(list(updates)).drop_duplicates()
        signals = list(own.take(new["feed"].to_numpy(), new["at"].to_numpy()))
        state.update((own.runs, own.pending, own.last))
        yield pd.DataFrame(signals, columns=["run", "at", *[f"n{i}" for i in range(n)]]).astype("int64")

    number = F.coalesce(*[F.when(F.col("feed") == name, F.lit(i)) for i, name in enumerate(feeds)]).cast("long")
    updates = loads.select(number.alias("feed"), F.unix_micros("loaded_at").alias("at")).where("feed is not null and at is not null")
    signals = (updates.mapInPandas(distinct, "feed long, at long").withColumn("gate", F.lit(0)).groupBy("gate")
               .applyInPandasWithState(gate, "run long, at long, " + ", ".join(f"n{i} long" for i in range(n)),
                                       "runs long, pending array<long>, last array<long>", "append", GroupStateTimeout.NoTimeout))
    return signals.select(F.col("run").alias("run_number"), F.timestamp_micros("at").alias("triggered_at"),
                          *[F.col(f"n{i}").alias(f"{name}_updates") for i, name in enumerate(feeds)])


def stream_transform_triggers(loads: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a row to ``target`` for every transform run that is due."""
    w = transform_triggers(loads).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(target)
