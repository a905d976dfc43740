"""Forecasts, sender scores, baskets, profiles and acceptance figures on small or whole tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retail_spark.operators import analytics, forecast
from retail_spark.plans import jobs

from .conftest import data_dir


def test_forecast_repeats_a_weekly_pattern(spark):
    # Made-up sales: Mondays bring 70, other days 10; one channel starts too late to be forecast.
    end = dt.date(2026, 6, 30)
    days = [end - dt.timedelta(days=n) for n in range(120)]
    rows = [(d, "WEB", "EUR", Decimal(70 if d.weekday() == 0 else 10)) for d in days] + [(end, "STORE", "EUR", Decimal(5))]
    daily = spark.createDataFrame(rows, "order_date date, sales_channel string, currency string, net_sales_amount decimal(28,2)")
    got = forecast.sales_forecast(daily, "2026-06-30").collect()
    assert len(got) == 56 and {r.sales_channel for r in got} == {"WEB"}
    for r in got:
        want = 70 if r.forecast_date.weekday() == 0 else 10
        assert r.forecast_amount == want
        assert r.actual_amount == (want if r.forecast_date <= end else None)


def test_forecast_beats_repeating_the_last_known_week(spark):
    daily = {
        (r.sales_channel, r.currency, r.order_date): float(r.net_sales_amount or 0)
        for r in jobs.marts.daily_sales(jobs._facts(spark, data_dir("sf0.01"))).collect()
    }
    end, error, repeated = dt.date(2026, 6, 30), 0.0, 0.0
    for r in jobs.sales_forecast(spark, data_dir("sf0.01")).collect():
        if r.forecast_date <= end:
            weeks = (r.forecast_date - (end - dt.timedelta(days=28)) + dt.timedelta(days=6)).days // 7
            last = r.forecast_date - dt.timedelta(days=7 * weeks)
            error += abs(r.forecast_amount - float(r.actual_amount))
            repeated += abs(daily.get((r.sales_channel, r.currency, last), 0) - float(r.actual_amount))
    assert 0 < error <= repeated


def test_basket_amounts_add_up_to_both_daily_reports(spark):
    tables, total = data_dir("odd"), {}
    for report in (jobs.daily_sales(spark, tables), jobs.store_daily_sales(spark, tables)):
        for r in report.groupBy("sales_channel", "currency").agg({"net_sales_amount": "sum"}).collect():
            total[r[0], r[1]] = total.get((r[0], r[1]), 0) + (r[2] or 0)
    got = jobs.store_vs_web_basket(spark, tables).collect()
    assert {(r.sales_channel, r.currency): r.net_sales_amount or 0 for r in got} == total


def test_repeated_rows_add_no_baskets_or_lines(spark):
    rows = [("O1", 1, "WEB", "EUR", Decimal(2)), ("O1", 1, "WEB", "EUR", Decimal(2)), ("O1", None, "WEB", "EUR", None)]
    facts = spark.createDataFrame(rows, "order_id string, line_number int, sales_channel string, currency string, net_sales_amount decimal(18,2)")
    assert [tuple(r) for r in analytics.store_vs_web_basket(facts).collect()] == [("WEB", "EUR", 1, 1, Decimal(4), 1.0, 4.0)]
