"""Incremental view maintenance: keep a stored result equal to a batch query over all readings so far.

Readings can arrive months late and supersede existing ones, so no watermark is safe and Spark's state
store would have to hold the whole archive. State is instead kept in a table of deduplicated readings,
with the lowest ``seq`` per key. Each micro-batch upserts into that table and recomputes only the affected
result rows, reading and rewriting just the time buckets around its readings.
Both commits use the batch ID as their commit ID, so replaying a batch is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators.dedupe import dedupe_by_arrival
from isotherm.schema import READINGS, Timeline
from isotherm.sources.keyed_table import KeyedTable
from isotherm.sources.outputs import Workspace


class IncrementalView(ABC):
    """A query over deduplicated readings, with the dependencies between its input and result rows."""

    timeline: Timeline
    measures: Sequence[str]
    # Maximum time between two readings that contribute to the same result row.
    reach: timedelta

    def relevant(self, readings: DataFrame) -> DataFrame:
        """Filter raw readings to those that can affect the result."""
        return readings

    def arranged(self, readings: DataFrame) -> DataFrame:
        """Repartition the full set of stored readings for :meth:`compute`, if needed."""
        return readings

    @abstractmethod
    def compute(self, readings: DataFrame) -> DataFrame:
        """Compute the result rows from deduplicated readings."""

    @abstractmethod
    def affected_by(self, changed_keys: DataFrame) -> DataFrame:
        """Return the distinct result keys affected by readings at the given stations and timestamps."""

    @abstractmethod
    def inputs_of(self, result_keys: DataFrame, readings: DataFrame) -> DataFrame:
        """Return the readings needed to compute the rows for ``result_keys``."""


class ViewMaintainer:
    """Maintains an incremental view using a workspace's ``arrivals`` and ``result`` tables."""

    def __init__(self, view: IncrementalView, workspace: Workspace):
        self.view = view
        self.checkpoint = workspace.path("checkpoint")
        self.arrivals = KeyedTable(
            workspace.spark, workspace.path("arrivals"), READINGS
        )
        self.result = KeyedTable(
            workspace.spark, workspace.path("result"), view.timeline
        )

    def start(
        self, readings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        With a ``trigger_interval`` such as '1 minute', it runs indefinitely. Otherwise it processes the
        available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        filtered = self.view.relevant(readings).select(
            *READINGS.columns, "seq", *self.view.measures
        )
        writer = filtered.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, readings: DataFrame) -> DataFrame:
        """Process all data currently available in the stream and return the result."""
        self.start(readings).awaitTermination()
        if self.result.next_commit() == 0:
            return self.view.compute(
                readings.sparkSession.createDataFrame([], readings.schema)
            )
        return self.result.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch and recompute the affected result rows."""
        if self.result.next_commit() not in (batch_id, batch_id + 1):
            raise RuntimeError(
                f"{self.checkpoint} is at batch {batch_id}, which doesn't fit {self.result.path}"
            )
        view = self.view
        # The first batch backfills the existing archive, so its series are long.
        deduplicated = dedupe_by_arrival(
            batch_df, ["seq", *view.measures], compress=batch_id == 0
        )
        if batch_id == 0:
            self.arrivals.commit(batch_id, deduplicated)
            self.result.commit(
                batch_id, view.compute(view.arranged(self.arrivals.read()))
            )
            return
        self.arrivals.upsert(batch_id, deduplicated, -F.col("seq"))
        changed_keys = self.arrivals.changed_keys(batch_id)
        nearby_readings = self.arrivals.read(
            self.arrivals.buckets_near(changed_keys, READINGS.time, view.reach)
        )
        result_keys = view.affected_by(changed_keys)
        self.result.commit(
            batch_id,
            view.compute(view.inputs_of(result_keys, nearby_readings)),
            result_keys,
        )
