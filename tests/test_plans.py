"""Tests that physical plans keep the optimizations needed for large tables."""

import re

import pytest
from drawsight.plans.risk import queries as risk
from drawsight.plans.sales import lookup
from drawsight.sources.catalog import BEHAVIOUR, DRAW_SALES, PROFILES
from drawsight.sources.tables import load
from tests.helpers import get_physical_plan, settings


def test_draw_and_account_filters_are_pushed_down_to_scan(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        lookup_plan = get_physical_plan(
            lookup.lookup_sales(
                load(spark, odd_dir, DRAW_SALES), [("a", "1"), ("b", "2")]
            )
        )
        streak_plan = get_physical_plan(risk.severe_streak_rebuild(spark, odd_dir))
    assert re.search(r"PushedFilters: \[.*In\(saledrawnumber, \[1,2\]\)", lookup_plan)
    assert re.search(
        r"PushedFilters: \[.*In\(account, \[always severe,monitor\]\)", streak_plan
    )
