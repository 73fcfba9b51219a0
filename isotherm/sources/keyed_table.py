"""A Parquet table that supports upserts by rewriting only the affected time buckets."""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.functions.times import epoch_seconds, duration_seconds
from isotherm.schema import DAY, Timeline
from isotherm.session import BUCKET_DAYS_KEY, get_setting
from isotherm.sources import storage
from isotherm.sources.outputs import materialize, write_series

_COMMIT_PATTERN = re.compile(r"commit-(\d+)")
_BUCKET_PATTERN = re.compile(r"_bucket=(-?\d+)")


class KeyedTable:
    """A copy-on-write table with one row per series and timestamp, partitioned into time buckets.

    The first commit fixes the bucket width. Each commit writes the affected buckets to a new directory,
    followed by a manifest that maps every bucket to the commit containing it. A commit is visible only
    once its manifest exists, so commits are atomic, an interrupted write can be retried, and replaying a
    completed commit is a no-op. Reads are plain scans. Assumes a single writer. Superseded buckets are
    retained for in-flight readers.
    """

    def __init__(self, spark: SparkSession, path: str, timeline: Timeline):
        self.spark = spark
        self.path = path
        self.timeline = timeline

    def next_commit(self) -> int:
        """Return the last completed commit ID plus one, or 0 if there is no completed commit."""
        commit_ids = sorted(self._numbered(self.path, _COMMIT_PATTERN), reverse=True)
        return next(
            (
                commit_id + 1
                for commit_id in commit_ids
                if storage.exists(self.spark, self._manifest_path(commit_id))
            ),
            0,
        )

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally restricted to ``buckets``."""
        return self._scan(buckets).filter("_present").drop("_present", "_commit")

    def buckets_near(
        self, df: DataFrame, time_col: str, margin: timedelta = timedelta()
    ) -> set[int]:
        """Return the IDs of the buckets within ``margin`` of any timestamp in ``df``."""
        bucket_days = self._manifest()["bucket_days"]
        bucket_ids = F.sequence(
            _bucket_id(time_col, bucket_days, -margin),
            _bucket_id(time_col, bucket_days, margin),
        )
        return {
            bucket
            for (bucket,) in df.select(F.explode(bucket_ids)).distinct().collect()
        }

    def commit(
        self, commit_id: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Commit ``df``, overwriting existing rows with the same keys.

        ``replacing`` restricts the commit to the given keys and deletes those that have no row in ``df``.
        """
        next_commit_id = self.next_commit()
        if commit_id < next_commit_id:
            return
        changes = df.withColumn("_present", F.lit(True))
        if replacing is not None:
            changes = replacing.join(changes, self.timeline.columns, "left")
        changes = changes.withColumn("_commit", F.lit(commit_id).cast("long"))
        if next_commit_id == 0:
            self._write(
                commit_id, changes, get_setting(self.spark, BUCKET_DAYS_KEY), {}
            )
            return
        changes = materialize(changes)
        manifest = self._manifest()
        existing = self._scan(self.buckets_near(changes, self.timeline.time)).filter(
            "_present"
        )
        unchanged = existing.join(changes, self.timeline.columns, "left_anti")
        self._write(
            commit_id,
            unchanged.unionByName(changes),
            manifest["bucket_days"],
            dict(manifest["holders"]),
        )

    def upsert(
        self, commit_id: int, df: DataFrame, rank: Column, within: Column | None = None
    ) -> None:
        """Commit the rows of ``df`` that are new or have a higher ``rank`` than the existing row.

        ``within`` restricts the comparison to the existing rows that could outrank incoming ones.
        """
        if 0 < self.next_commit() <= commit_id:
            existing = self.read(self.buckets_near(df, self.timeline.time))
            existing = existing if within is None else existing.filter(within)
            existing_ranks = existing.select(
                *self.timeline.columns, rank.alias("_rival")
            )
            joined = df.join(existing_ranks, self.timeline.columns, "left")
            df = joined.filter(
                F.col("_rival").isNull() | (rank > F.col("_rival"))
            ).drop("_rival")
        self.commit(commit_id, df)

    def changed_keys(self, commit_id: int) -> DataFrame:
        """Return the keys written or deleted by ``commit_id``, which must be the latest commit."""
        written_buckets = {
            bucket
            for bucket, bucket_commit in self._manifest()["holders"]
            if bucket_commit == commit_id
        }
        return (
            self._scan(written_buckets)
            .filter(F.col("_commit") == commit_id)
            .select(*self.timeline.columns)
        )

    def _scan(self, buckets: Collection[int] | None) -> DataFrame:
        manifest = self._manifest()
        schema = StructType.fromJson(manifest["schema"])
        bucket_paths = [
            storage.join_path(self._folder(commit_id), f"_bucket={bucket}")
            for bucket, commit_id in manifest["holders"]
            if buckets is None or bucket in buckets
        ]
        return self.spark.read.schema(schema).parquet(*bucket_paths)

    def _write(
        self,
        commit_id: int,
        df: DataFrame,
        bucket_days: int,
        bucket_commits: dict[int, int],
    ) -> None:
        bucketed = df.withColumn("_bucket", _bucket_id(self.timeline.time, bucket_days))
        # Each task writes its own part of every bucket. Repartitioning would shuffle several times the table's size.
        sorted_df = bucketed.sortWithinPartitions("_bucket", *self.timeline.columns)
        write_series(sorted_df, self._folder(commit_id), partition_by=["_bucket"])
        bucket_commits = bucket_commits | dict.fromkeys(
            self._numbered(self._folder(commit_id), _BUCKET_PATTERN), commit_id
        )
        manifest = {
            "schema": df.schema.jsonValue(),
            "bucket_days": bucket_days,
            "holders": sorted(bucket_commits.items()),
        }
        storage.write_text(
            self.spark, self._manifest_path(commit_id), json.dumps(manifest)
        )

    def _manifest(self) -> dict:
        next_commit_id = self.next_commit()
        if next_commit_id == 0:
            raise FileNotFoundError(f"no finished commit in {self.path}")
        return json.loads(
            storage.read_text(self.spark, self._manifest_path(next_commit_id - 1))
        )

    def _numbered(self, directory: str, pattern: re.Pattern) -> list[int]:
        return [
            int(match[1])
            for match in map(pattern.fullmatch, storage.list_dir(self.spark, directory))
            if match
        ]

    def _folder(self, commit_id: int) -> str:
        return storage.join_path(self.path, f"commit-{commit_id:08d}")

    def _manifest_path(self, commit_id: int) -> str:
        return storage.join_path(self._folder(commit_id), "_MANIFEST")


def _bucket_id(
    time_col: str, bucket_days: int, offset: timedelta = timedelta()
) -> Column:
    return F.floor(
        (epoch_seconds(time_col) + int(offset.total_seconds()))
        / duration_seconds(bucket_days * DAY)
    )
