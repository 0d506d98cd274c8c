"""Approximate reports checked against exact answers computed by brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from retailflow import jobs
from retailflow.plans import orders
from retailflow.sources.tables import SourceTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_retailers_within_five_percent(spark, folder):
    facts = orders.order_lines(SourceTables.parquet(spark, folder))
    exact = {r[0]: r[1] for r in facts.groupBy("distributor").agg(F.countDistinct("customer_id")).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_distinct_retailers_by_distributor(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, value in exact.items():
        assert abs(approx[key] - value) <= 0.05 * value


def test_order_value_quantiles_within_rank_error(spark, folder):
    facts = orders.order_lines(SourceTables.parquet(spark, folder))
    per_order = facts.filter("total_amount IS NOT NULL").groupBy("order_id").agg(
        F.max("total_amount").cast("double").alias("v")
    )
    values = sorted(r["v"] for r in per_order.collect())
    n = len(values)
    result = {r["quantile"]: r["total_amount"] for r in jobs.approx_order_value_quantiles(spark, folder).collect()}
    if n == 0:
        assert result == {}
        return
    assert set(result) == {0.5, 0.9, 0.99}
    for q, got in result.items():
        target = math.ceil(q * n)
        lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
        assert got in values[lo - 1: hi], (q, got)


def test_top_variants_cover_heavy_hitters(spark, folder):
    li = SourceTables.parquet(spark, folder).line_item
    n = li.count()
    exact = {r[0]: r[1] / n for r in li.filter("variant_id IS NOT NULL").groupBy("variant_id").count().collect()}
    reported = {r[0]: r[1] for r in jobs.approx_top_variants(spark, folder).collect()}
    for variant, share in exact.items():
        if share >= 0.01:
            assert variant in reported
        if share < 0.005:
            assert variant not in reported
    for variant, share in reported.items():
        assert abs(share - exact[variant]) <= 0.1 * exact[variant]
