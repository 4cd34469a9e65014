"""Database round trips on an in-memory database, and checks on the physical plans."""

import pytest

from changeflow.plans import topics, traffic
from oracle import data_dir


def test_offset_range_reaches_the_scan(spark):
    plan = topics.topic_offset_range_listing(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(offset), EqualTo(topic,cdc-main)" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,key:string,value:string>" in plan


def test_click_reports_read_only_the_value_column(spark):
    plan = traffic.daily_pv_uv_from_records(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan
