"""Table changes on small tables built here."""

import json
import os
import tempfile

from pyspark.sql import functions as F
from faregate.operators import tables
from faregate.operators.aggregates import limit_rows, sort_top_k
from faregate.operators.tables import (
    create_table_if_absent,
    create_table_like,
    delete_where,
    merge_insert_new,
    truncate_table,
    unique_name,
)
from faregate.sinks import write_day_partition


def _table(spark, rows):
    t = unique_name("t")
    create_table_if_absent(spark, t, "k bigint, a string, b string", tempfile.mkdtemp() + "/t")
    spark.createDataFrame(rows, "k bigint, a string, b string").write.insertInto(t)
    return t


def test_delete_keeps_rows_where_predicate_is_null(spark):
    t = _table(spark, [(1, "x", None), (2, "y", "z"), (None, "n", "m")])
    delete_where(spark, t, F.col("k") == 2, tempfile.mkdtemp() + "/v2")
    assert sorted(r["a"] for r in spark.table(t).collect()) == ["n", "x"]


def test_truncate_keeps_schema(spark):
    t = _table(spark, [(1, "x", None)])
    truncate_table(spark, t)
    assert spark.table(t).count() == 0 and spark.table(t).columns == ["k", "a", "b"]


def test_merge_insert_new_only_adds_unseen_keys(spark):
    t = _table(spark, [(1, "x", None)])
    src = spark.createDataFrame([(1, "dup", "1"), (2, "new", "2"), (2, "new again", "3")], "k bigint, a string, b string")
    merge_insert_new(spark, t, src, "k")
    merge_insert_new(spark, t, src, "k")
    assert sorted(r["a"] for r in spark.table(t).collect()) == ["new", "new again", "x"]


def test_create_table_like_has_no_rows(spark):
    src = spark.createDataFrame([(1, "x")], "k bigint, a string")
    t = unique_name("like")
    ddl = create_table_like(spark, src, t, tempfile.mkdtemp() + "/l")
    assert spark.table(t).count() == 0 and "k BIGINT" in ddl


def test_day_partition_rewrite_touches_only_its_day(spark):
    out = tempfile.mkdtemp() + "/days"
    d1 = spark.createDataFrame([("2019-03-10", 1), ("2019-03-10", 2)], "day string, v int").withColumn("day", F.col("day").cast("date"))
    d2 = spark.createDataFrame([("2019-03-11", 3)], "day string, v int").withColumn("day", F.col("day").cast("date"))
    write_day_partition(d1, out)
    write_day_partition(d2, out)
    write_day_partition(d1.where(F.col("v") == 1), out)
    assert sorted(r["v"] for r in spark.read.parquet(out).collect()) == [1, 3]


def test_sorting_and_limits(spark):
    df = spark.createDataFrame([(None, 1), (2, 2), (1, 3)], "a int, b int")
    assert [r["b"] for r in sort_top_k(df, ["a"], 2).collect()] == [3, 2]
    assert limit_rows(df, 2).count() == 2


def test_only_few_keys_are_sent_to_every_task(spark, monkeypatch):
    source = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4), ("c", 5), ("d", 6)], "k string, v int")
    for held, want in ((["a", "a"], [2, 3, 4, 5, 6]), (["a", "b", "c", None], [4, 6]), ([], [1, 2, 3, 4, 5, 6])):
        target = spark.createDataFrame([(k,) for k in held], "k string")
        for most in (100_000, 1, 0):
            monkeypatch.setattr(tables, "BROADCAST_KEYS", most)
            kept = tables.anti_join_new(source, target, "k")
            assert sorted(r.v for r in kept.collect()) == want
            if held and not most:
                assert "BroadcastHashJoin" not in kept._jdf.queryExecution().executedPlan().toString()
