"""Upsert refetched readings into the stored hourly archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.dedupe import dedupe_by_time, dedupe_by_arrival
from isotherm.schema import HOURLY_MEASURES
from isotherm.sources.keyed_table import KeyedTable

_PROVENANCE_COLUMN_TYPES = {"fetched_at": "timestamp_ntz", "refetch_id": "bigint"}


def initialize_archive(archive: KeyedTable, readings: DataFrame) -> None:
    """Store the first arrival for each station and time, unless the archive already exists."""
    null_provenance = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _PROVENANCE_COLUMN_TYPES.items()
    }
    if archive.next_commit() == 0:
        archive.commit(
            0, dedupe_by_arrival(readings, HOURLY_MEASURES).withColumns(null_provenance)
        )


def upsert_refetches(archive: KeyedTable, refetches: DataFrame) -> None:
    """Upsert whole rows, keeping the latest fetch per key. Idempotent and independent of arrival order."""
    recency = F.struct(*_PROVENANCE_COLUMN_TYPES)
    latest = dedupe_by_time(
        refetches,
        [*HOURLY_MEASURES, *_PROVENANCE_COLUMN_TYPES],
        recency,
        keep_last=True,
    )
    archive.upsert(
        archive.next_commit(), latest, recency, within=F.col("fetched_at").isNotNull()
    )
