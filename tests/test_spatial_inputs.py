"""Tests for masking imputed values that the spatial features do not use."""

from __future__ import annotations

from isotherm.datasets import preparation, snapshots
from isotherm.schema import SIDES
from isotherm.sources.outputs import materialize
from tests.support import assert_same_rows


def test_masking_unused_inputs_preserves_spatial_features(spark):
    snapshot_hours = {"day": 6, "night": 18}
    measures = [*snapshots.CORE_MEASURES, "wdir"]
    key_exprs = [
        "string(id % 2) as station_id",
        "timestampadd(hour, id div 2, timestamp_ntz'2024-03-09') as obs_time",
    ]
    imputed_df = spark.range(144).selectExpr(
        *key_exprs, *[f"sin(id + {i}) as {name}" for i, name in enumerate(measures)]
    )
    stations_df = spark.range(1).selectExpr(
        "'0' as station_id", "true as is_main", *[f"'1' {side}_id" for side in SIDES]
    )
    masked_df = snapshots.mask_spatial_inputs(imputed_df, snapshot_hours)
    assert masked_df.count() == 144 and masked_df.dropna().count() == 2 * 3 * 3
    panels = [
        materialize(preparation.combined_panel(df, stations_df))
        for df in (masked_df, imputed_df)
    ]
    for aligned in (False, True):
        actual, expected = (
            snapshots.spatial_features(panel, snapshot_hours, aligned=aligned).toArrow()
            for panel in panels
        )
        assert expected.num_rows == 6
        assert_same_rows(actual, expected)
