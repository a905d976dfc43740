"""Shifts between deliveries against a brute-force comparison."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from retail_spark.operators import shifts
from retail_spark.plans import jobs

from .conftest import data_dir


def brute_force(counts):
    files = defaultdict(list)
    for r in counts:
        files[r.entity, r.column_name, r.arrival, r.source_file] += [r.number if r.text is None else r.text] * r.n
    found = {}
    for (entity, column, arrival, file), mine in files.items():
        earlier = sorted(v for (e, c, at, _), values in files.items() if (e, c) == (entity, column) and at < arrival for v in values)
        if earlier:
            mine.sort()
            ends = [(side(mine, v) / len(mine), side(earlier, v) / len(earlier)) for v in {*mine, *earlier} for side in (bisect_left, bisect_right)]
            found[entity, file, column] = (len(mine), len(earlier), max(abs(a - b) for a, b in ends))
    return found


def test_distances_equal_brute_force(spark):
    """Made-up files: odd prices, ties of arrival, a re-sent file and one with another spread."""
    rows = [("a", 1, [1, 2, 2, 9]), ("b", 1, [5]), ("c", 2, [0, 2, 10, 10, 11]), ("d", 3, [20] * 50), ("a again", 4, [1, 2, 2, 9]), ("e", 5, [3])]
    data = [("orders", "price", f, t, float(v), None) for f, t, values in rows for v in values]
    data += [("orders", "code", f, t, None, "xyzéA"[v % 5]) for f, t, values in rows for v in values]
    df = spark.createDataFrame(data, "entity string, column_name string, source_file string, day int, number double, text string")
    counts = df.selectExpr("entity", "column_name", "source_file", "timestamp_seconds(day) arrival", "cast(number as decimal(12,2)) number", "text")
    counts = counts.groupBy(*counts.columns).count().withColumnRenamed("count", "n")
    found = {(r.entity, r.source_file, r.column_name): r for r in shifts.delivery_shifts(counts).collect()}
    expected = brute_force(counts.collect())
    assert found.keys() == expected.keys() and len(found) == 8
    for key, (n, m, distance) in expected.items():
        assert (found[key].file_values, found[key].earlier_values) == (n, m)
        assert found[key].distance == pytest.approx(distance)
    assert found["orders", "d", "price"].shifted and not found["orders", "a again", "price"].shifted
    assert shifts.delivery_shifts(counts.limit(0)).count() == 0


def test_shifts_of_delivered_tables(spark):
    tables = data_dir("sf0.001")
    found = jobs.delivery_shifts(spark, tables).where("entity = 'products'").collect()
    counts = shifts.value_counts({e: jobs._raw(spark, tables, e) for e in shifts.COMPARED}, jobs.REPORT_NAME)
    expected = brute_force(counts.where("entity = 'products'").collect())
    assert {(r.entity, r.source_file, r.column_name) for r in found} == expected.keys() and found
    for r in found:
        n, m, distance = expected[r.entity, r.source_file, r.column_name]
        assert r.distance == pytest.approx(distance)
        assert r.shifted == (distance > 1.95 * math.sqrt((n + m) / (n * m)))


def test_counts_are_not_sent_whole_to_every_task(spark):
    """Counts of earlier values grow with the deliveries, so Spark must not broadcast them, however small they seem."""
    counts = spark.range(3).selectExpr(
        "'orders' entity", "'code' column_name", "concat('f', id) source_file", "timestamp_seconds(id) arrival",
        "cast(null as decimal(12,2)) number", "cast(id as string) text", "id + 1 n",
    )
    plan = shifts.delivery_shifts(counts)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "level" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
