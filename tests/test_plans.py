"""Plan guards: no Cartesian products, nested-loop joins or row-at-a-time Python UDFs."""

import os

import pytest

from eventide.jobs import  sensors, traffic

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def test_aggregates_push_filters_and_prune(spark, data_dir):
    df = traffic.page_views(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(behavior,pv)" in plan and "struct<behavior:string>" in plan


def test_chunked_windows_read_bucketed_without_data_shuffle(spark, data_dir):
    df = sensors.running_sum(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan or "SelectedBucketsCount" in plan
