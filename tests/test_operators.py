"""Operators and expressions on small made-up rows, including odd ones."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from conftest import tables
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailflow.functions.json import json_field_text
from retailflow.functions.money import line_amount, minor_to_major, order_total
from retailflow.functions.text import clean_text
from retailflow.operators.coerce import coerce_batch
from retailflow.operators.dedup import keep_first
from retailflow.operators.keys import key_violations, upsert
from retailflow.operators.windows import previous_row
from retailflow.plans import orders
from retailflow.schemas import ORDERS_SCHEMA
from retailflow.sources.tables import SchemaMismatch, SourceTables, conform


def test_json_field_text(spark):
    docs = [
        '{"mode":1.50}', '{"mode":"UPI"}', "{mode:UPI}", '{"mode":null}', "{}", None, '{"mode":true}',
        '{"mode":" DC "}', '{"a":{"mode":1},"mode":2}', '{"mode":"a\\u00e9"}', "[1,2]", '{"mode":-0.10}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    got = [r[0] for r in df.select(json_field_text(F.col("d"), "mode")).collect()]
    assert got == ["1.50", "UPI", None, None, None, None, "true", " DC ", "2", "aé", None, "-0.10"]


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 3), (-1, 3), (5, 1), (None, 2), (7, 0)], "p bigint, q int")
    got = [r[0] for r in df.select(line_amount(F.col("p"), F.col("q")) / 1).collect()]
    assert got[:2] == [Decimal("0.03"), Decimal("-0.03")]
    halves = spark.createDataFrame([(1, 1)], "a bigint, b bigint").select(
        order_total(F.lit(1), F.lit(0)).alias("t"), minor_to_major(F.lit(12345)).alias("m")
    ).collect()[0]
    assert (halves["t"], halves["m"]) == (Decimal("0.01"), Decimal("123.45"))


def test_clean_text(spark):
    values = [" nan ", "None", "", "　x\t", "NaN", "null", None, "  "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(clean_text(F.col("v"))).collect()] == [
        None, None, None, "x", "NaN", "null", None, None,
    ]


def test_keep_first_is_order_independent(spark):
    rows = [(1, q, s) for q in (None, 2, 2, 1) for s in ("a", "b", None)]
    df = spark.createDataFrame(rows, "k int, q int, s string")
    a = keep_first(df, ["k"], [("q", "desc")]).collect()
    b = keep_first(df.repartition(5).orderBy(F.rand(3)), ["k"], [("q", "desc")]).collect()
    assert a == b == [(1, 2, "b")]


def test_previous_row_matches_plain_window(spark):
    rng = random.Random(7)
    # One hot group holds a third of the rows; NULL group included.
    rows = []
    for i in range(600):
        group = 0 if i % 3 == 0 else rng.choice([1, 2, 3, None])
        rows.append((group, i, datetime(2024, 1, 1 + rng.randrange(20), rng.randrange(24))))
    df = spark.createDataFrame(rows, "g int, id int, ts timestamp")
    split = previous_row(df, ["g"], ["ts", "id"], F.col("ts").cast("date"), ["id", "ts"])
    w = Window.partitionBy("g").orderBy("ts", "id")
    plain = df.select("*", F.lag("id").over(w).alias("previous_id"), F.lag("ts").over(w).alias("previous_ts"))
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_key_violations_and_upsert(spark):
    batch = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (2, None, "c"), (3, 3, "d")], "o int, v int, x string")
    bad = sorted(map(tuple, key_violations(batch, ["o", "v"]).collect()), key=str)
    assert bad == [(1, 1, 2, "duplicate_key"), (2, None, 1, "null_key")]
    target = spark.createDataFrame([(1, 1, "old"), (4, 4, "keep")], "o int, v int, x string")
    good = batch.filter("o = 3").unionByName(spark.createDataFrame([(1, 1, "new")], "o int, v int, x string"))
    merged = sorted(map(tuple, upsert(target, good, ["o", "v"]).collect()))
    assert merged == [(1, 1, "new"), (3, 3, "d"), (4, 4, "keep")]
    with pytest.raises(ValueError):
        upsert(target, good.withColumn("extra", F.lit(1)), ["o", "v"])


def test_coerce_batch(spark):
    # Text values made up for the test, including unparseable ones.
    text = spark.createDataFrame(
        [("12.0", "2024-01-01 05:30:00.000000+05:30", "599.97", "3.0"),
         ("x", "not a date", "n/a", "2.5"),
         ("7", "2024-01-01 00:00:00", None, None)],
        "order_id string, order_date string, line_item_amount string, quantity string",
    )
    got = coerce_batch(text, ORDERS_SCHEMA).select("order_id", "order_date", "line_item_amount", "quantity").collect()
    assert [tuple(r) for r in got] == [
        (12, datetime(2024, 1, 1), Decimal("599.97"), 3),
        (None, None, None, None),
        (7, datetime(2024, 1, 1), None, None),
    ]


def test_declared_schema_rejects_missing_and_mistyped_columns(spark):
    with pytest.raises(SchemaMismatch, match="cart.*context"):
        conform(spark.createDataFrame([(1,)], "id bigint"), "cart")
    with pytest.raises(SchemaMismatch, match="cart.*id"):
        conform(spark.createDataFrame([("x", "{}")], "id string, context string"), "cart")
    widened = conform(spark.createDataFrame([(1, "{}", 5)], "id int, context string, extra int"), "cart")
    assert widened.dtypes == [("id", "bigint"), ("context", "string")]


def test_plans_push_filters_and_avoid_python_and_cartesian(spark, data_dir):
    src = SourceTables.parquet(spark, f"{data_dir}/sf0.001")
    plan = orders.order_lines(src)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(updated_at" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_empty_sources_give_empty_fact(spark):
    assert orders.order_lines(tables(spark, {})).count() == 0


def test_fact_has_more_tasks_the_more_lines_there_are(spark, data_dir, monkeypatch):
    src = SourceTables.parquet(spark, f"{data_dir}/sf0.001")
    lines = src.line_item.count()
    monkeypatch.setattr(orders, "LINES_PER_TASK", lines // 20)
    facts = orders.order_lines(src)
    assert facts.rdd.getNumPartitions() == orders.fact_tasks(src) >= 20


def test_full_load_shuffles_lines_once_per_key(spark, data_dir):
    src = SourceTables.parquet(spark, f"{data_dir}/sf0.001")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = orders._changed_lines(src, orders.DEFAULT_WATERMARK, orders._styled_variants(src), 8)
        plan = orders._best_lines(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Variants and products meet by product; then lines by variant, and by order.
    assert plan.count("Exchange") == 5


def test_best_sellers_lines_are_joined_in_several_tasks(spark, monkeypatch):
    # Made-up lines: variant 10 is on all orders, the others on one each.
    rows = {
        "line_item": [(order, variant, "M", 1, 5) for order in range(800) for variant in (10, 1000 + order)] + [(1, None, "L", 1, 5)],
        "product_variant": [(10, 100, "M", None), (1001, 100, "M", None)],
    }
    src = tables(spark, rows)
    monkeypatch.setattr(orders, "LINES_PER_TASK", 40)
    best_sellers, slices = orders._best_sellers(src.line_item)
    assert (best_sellers, slices) == ([10], 20)
    lines = src.line_item.select(F.col("order_id").alias("o_id"), F.col("variant_id").alias("line_variant_id"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = orders._with_variants(lines, orders._variants(src), best_sellers, slices, 8)
        found = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(found) == 1601
    assert sorted(r["o_id"] for r in found if r["variant_id"] == 10) == list(range(800))
    assert [r["o_id"] for r in found if r["variant_id"] == 1001] == [1]
    per_task = Counter(r["task"] for r in found if r["variant_id"] == 10)
    assert max(per_task.values()) < 400
