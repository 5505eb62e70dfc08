"""Physical plans: JVM-only expressions, pruned scans, map-side aggregation and version selection."""

from __future__ import annotations

import os
import re

import pytest

from dropzone import jobs
from dropzone.plans import matches
from dropzone.sources import read_export

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job,columns",
    [
        (jobs.mode_share, {"numGroups"}),
        (jobs.mode_kill_placement_curve, {"numGroups", "kills", "winPlacePerc"}),
        (jobs.zero_ride_share, {"rideDistance"}),
        (jobs.zero_kill_count, {"kills"}),
        (jobs.walk_band_placement_curve, {"walkDistance", "winPlacePerc"}),
    ],
    ids=lambda v: getattr(v, "__name__", "cols"),
)
def test_one_scan_of_only_the_needed_columns_without_python(spark, data_root, job, columns):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 1
    read = {field.split(":")[0] for field in schemas[0].split(",")}
    assert read == columns
    assert "HashAggregate" in plan and "partial_" in plan


def test_current_rows_are_limited_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.team_totals(spark, os.path.join(data_root, "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_weapon_catalog_join_is_broadcast_without_cross_products(spark, data_root):
    plan = _plan(jobs.headshot_rate_by_weapon(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_team_ranks_are_computed_in_small_parts(spark, data_root):
    teams = matches.team_placement_features(read_export(spark, os.path.join(data_root, "sf0.001")))
    assert teams.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
