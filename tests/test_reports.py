"""Reports without reference SQL, checked against brute-force computations."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from retail_spark.plans import jobs

from .compare import duckdb_rows
from .conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_approx_distinct_customers_within_bounds(spark, tables):
    exact = {
        r[0]: (r[1], r[2])
        for r in duckdb_rows(
            tables,
            jobs.SALES_LINES_SQL.replace(
                " SELECT * FROM sales_lines",
                " SELECT order_date, count(DISTINCT customer_id), count(*) FROM sales_lines"
                " WHERE customer_id IS NOT NULL GROUP BY 1",
            ),
        )
    }
    got = {r.order_date: (r.approx_customers, r.lines) for r in jobs.approx_distinct_customers_daily(spark, tables).collect()}
    assert set(got) == set(exact)
    close = 0
    for day, (approx, lines) in got.items():
        true, true_lines = exact[day]
        assert lines == true_lines
        assert abs(approx - true) <= max(0.15 * true, 1)
        close += abs(approx - true) <= 0.05 * true
    assert close >= 0.95 * len(got)


def test_approx_quantiles_rank_within_one_percent(spark, tables):
    totals = defaultdict(list)
    for r in analytics_totals(spark, tables):
        totals[r.currency].append(r.net_sales_amount)
    for r in jobs.approx_order_value_quantiles(spark, tables).collect():
        values = sorted(totals[r.currency])
        assert r.orders == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            share = sum(1 for x in values if x <= v) / len(values)
            assert abs(share - q) <= 0.01 or len(values) < 100
            assert values[0] <= v <= values[-1]
        assert r.p50 <= r.p90 <= r.p99


def analytics_totals(spark, tables):
    return jobs.order_net_totals(spark, tables).where("net_sales_amount IS NOT NULL").collect()


def test_heavy_hitters(spark, tables):
    rows = [r.product_id for r in jobs.sales_lines(spark, tables).select("product_id").collect() if r.product_id]
    counts, n = Counter(rows), len(rows)
    got = {r.product_id: r.approx_rows for r in jobs.approx_top_products(spark, tables).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, approx in got.items():
        assert abs(approx - counts[pid]) <= 0.001 * n
    assert counts.most_common(1)[0][0] in got


def test_key_conflicts_match_versions(spark, tables):
    cleaned = jobs._clean(spark, tables, "products")
    rows = [r.asDict() for r in cleaned.collect()]
    by_key = defaultdict(list)
    for r in rows:
        by_key[r["product_id"]].append(r)
    want = {}
    for key, versions in by_key.items():
        if len(versions) > 1:
            differ = sorted(
                c for c in ("category", "currency", "list_price", "product_name")
                if len({v[c] for v in versions}) > 1
            )
            want[key] = (len(versions), differ)
    got = {
        r.key_id: (r.versions, list(r.differing_columns))
        for r in jobs.key_conflicts(spark, tables).where("entity = 'products'").collect()
    }
    assert got == want
