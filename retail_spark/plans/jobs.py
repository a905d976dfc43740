"""Batch jobs over a folder of raw record tables.

Each public function takes a Spark session and the folder holding the raw
record tables (``raw_customers``, ``raw_products``, ``raw_orders``,
``raw_order_lines``, ``delivery_lines`` as Parquet) and returns the job's
result as a lazy DataFrame.  Every job reads the whole tables.

The jobs named after a silver or gold table also publish it in schemas of their
own, silver only when it passes its rules.  They never touch the tables that a
refresh publishes.  Jobs that read one
intermediate result several times, such as the four tables of a tie-out, write
it to the warehouse once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..config import PipelineConfig
from ..functions import rules
from ..operators import analytics, clean, customers, forecast, integrity, lineage, marts, periods, quality, reconcile, shifts, suggestions
from ..sources import delivery, synth
from ..schemas import CHECKS, RESCUED
from ..sources.raw_tables import bronze_shape, read_delivery_lines, read_raw, table_path
from . import publish, refresh, validation

# Bronze entity -> report entity name.
REPORT_NAME = {"customers": "customers", "products": "products", "orders": "orders", "order_items": "order_lines"}


def _raw(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    session.configure(spark)
    return read_raw(spark, tables_dir, entity)


def _clean(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """Cleaned rows with ``_rescued_data`` still attached (for the rules)."""
    return clean.CLEANERS[entity](_raw(spark, tables_dir, entity))


def _cleaned(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {e: _clean(spark, tables_dir, e) for e in clean.CLEANERS}


def _silver(df: DataFrame, entity: str) -> DataFrame:
    return df.select(*clean.SILVER_COLUMNS[entity])


def _cleaned_for_sales(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return clean.clean_for_sales({e: _raw(spark, tables_dir, e) for e in clean.CLEANERS})


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cleaned_for_sales(spark, tables_dir)
    return marts.sales_lines(c["order_items"], c["orders"], c["customers"], c["products"])


def _published(spark: SparkSession, tables_dir: str, df: DataFrame, dataset: str, gates: list[rules.Rule]) -> DataFrame:
    """Write a silver or gold table and publish it when it passes its gates; returns the written rows."""
    config = PipelineConfig.for_single_jobs(spark, tables_dir)
    return publish.publish_and_read(spark, df, dataset, gates, config, dataset.split("_")[0])


# --- silver --------------------------------------------------------------


def _silver_table(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    gates = rules.ROW_RULES[REPORT_NAME[entity]]()
    return _silver(_published(spark, tables_dir, _clean(spark, tables_dir, entity), f"silver_{entity}", gates), entity)


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """silver_customers over every loaded customer record."""
    return _silver_table(spark, tables_dir, "customers")


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """silver_products over every loaded catalogue record."""
    return _silver_table(spark, tables_dir, "products")


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """silver_orders over every loaded order record, all statuses."""
    return _silver_table(spark, tables_dir, "orders")


def clean_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """silver_order_items over every loaded order line."""
    return _silver_table(spark, tables_dir, "order_items")


# --- gold ----------------------------------------------------------------


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """gold_sales_lines: one enriched row per completed order line."""
    return _published(spark, tables_dir, _facts(spark, tables_dir), "gold_sales_lines", [])


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """gold_daily_sales: completed orders, units and revenue per day, channel, currency."""
    return _published(spark, tables_dir, marts.daily_sales(_facts(spark, tables_dir)), "gold_daily_sales", [])


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """gold_product_sales: completed orders, units and revenue per product and currency."""
    return _published(spark, tables_dir, marts.product_sales(_facts(spark, tables_dir)), "gold_product_sales", [])


def customer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """gold_customer_sales: completed orders, first/last date and revenue per customer."""
    return _published(spark, tables_dir, marts.customer_sales(_facts(spark, tables_dir)), "gold_customer_sales", [])


def pending_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending orders valued per day and channel like completed sales."""
    c = _cleaned_for_sales(spark, tables_dir)
    return marts.pending_order_value(c["order_items"], c["orders"], c["customers"], c["products"])


# --- integrity -----------------------------------------------------------


def integrity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """silver_integrity_checks: the nine key and reference checks."""
    return _published(spark, tables_dir, _checks(spark, tables_dir), CHECKS, rules.integrity_rules())


def _checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cleaned(spark, tables_dir)
    return integrity.integrity_checks(c["customers"], c["products"], c["orders"], c["order_items"])


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine checks sorted by name."""
    return integrity.integrity_report(_checks(spark, tables_dir))


def duplicate_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids held by more than one cleaned customer row (a changed record sent under an old key)."""
    return integrity.duplicate_customer_keys(_clean(spark, tables_dir, "customers"))


def duplicate_product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids held by more than one cleaned catalogue row, such as a re-priced product."""
    return integrity.duplicate_product_keys(_clean(spark, tables_dir, "products"))


def duplicate_order_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids held by more than one cleaned order row, such as a status that changed after delivery."""
    return integrity.duplicate_order_keys(_clean(spark, tables_dir, "orders"))


def duplicate_order_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(order, line number) pairs held by more than one cleaned order-line row."""
    return integrity.duplicate_order_line_keys(_clean(spark, tables_dir, "order_items"))


def orders_without_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned order rows whose customer is missing from the cleaned customers."""
    return integrity.orders_without_customers(
        _clean(spark, tables_dir, "orders"), _clean(spark, tables_dir, "customers")
    )


def lines_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned order lines whose order is missing from the cleaned orders."""
    return integrity.lines_without_orders(
        _clean(spark, tables_dir, "order_items"), _clean(spark, tables_dir, "orders")
    )


def lines_without_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned order lines whose product is missing from the cleaned catalogue."""
    return integrity.lines_without_products(
        _clean(spark, tables_dir, "order_items"), _clean(spark, tables_dir, "products")
    )


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders of any status that have no cleaned order line."""
    return integrity.orders_without_lines(
        _clean(spark, tables_dir, "orders"), _clean(spark, tables_dir, "order_items")
    )


def orders_before_customer_creation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(order, customer) row pairs where the order is dated before the customer was created."""
    return integrity.orders_before_customer_creation(
        _clean(spark, tables_dir, "orders"), _clean(spark, tables_dir, "customers")
    )


def reference_violation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows behind the reference and time checks."""
    c = _cleaned(spark, tables_dir)
    return integrity.reference_violation_rows(c["customers"], c["products"], c["orders"], c["order_items"])


# --- quality -------------------------------------------------------------


def _by_report_name(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {REPORT_NAME[e]: df for e, df in frames.items()}


def rule_violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violating rows of each of the 26 row rules."""
    return quality.rule_violation_report(_by_report_name(_cleaned(spark, tables_dir)))


def quality_gate_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which gated silver datasets may be published, and which rules stop them."""
    c = _cleaned(spark, tables_dir)
    report = quality.rule_violation_report(_by_report_name(c))
    checks = integrity.integrity_checks(c["customers"], c["products"], c["orders"], c["order_items"])
    return quality.quality_gate_status(report, checks)


def rule_violations_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-rule violations per delivered file."""
    return quality.rule_violations_by_file(_normalised_lineage(spark, tables_dir))


def _normalised_lineage(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Normalised, typed, not deduplicated rows that keep source_file and file_time."""
    return {
        REPORT_NAME[e]: normalise(_raw(spark, tables_dir, e), keep=("source_file", "file_time"))
        for e, normalise in clean.NORMALISERS.items()
    }


def sender_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of violating rows per sending region and day, to rank senders by delivery quality."""
    deliveries = spark.read.parquet(table_path(tables_dir, "delivery_files"))
    return quality.sender_quality_scorecard(_normalised_lineage(spark, tables_dir), deliveries)


def quarantine_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver and gold from sound records only; returns the records set aside, with reasons."""
    config = PipelineConfig.in_warehouse(spark, tables_dir)
    return refresh.quarantine_refresh(spark, config, _cleaned(spark, tables_dir))


# --- customers -----------------------------------------------------------


def _customer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All normalised customer records and later updates, repeats included, with lineage."""
    updates = bronze_shape(spark.read.parquet(table_path(tables_dir, "raw_customer_updates")), "customers")
    records = _raw(spark, tables_dir, "customers").unionByName(updates)
    return clean.normalise_customers(records, keep=("source_file", "file_time"))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer record and the period in which it held."""
    return customers.customer_history(_customer_records(spark, tables_dir))


def customer_country_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose country or city changed between versions, with the files and regions that sent them."""
    deliveries = spark.read.parquet(table_path(tables_dir, "delivery_files"))
    return customers.customer_country_drift(_customer_records(spark, tables_dir), deliveries)


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought."""
    c = _cleaned(spark, tables_dir)
    return customers.customer_rfm_scores(c["order_items"], c["orders"], c["customers"])


def historical_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales with the customer record that held on the day of the order, so that a move leaves past figures alone."""
    history = session.materialize(customers.customer_history(_customer_records(spark, tables_dir)))
    c = _cleaned(spark, tables_dir)
    return marts.historical_sales_lines(c["order_items"], c["orders"], c["products"], history)


def orphan_key_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing keys one typing error away from each reference without a match, so that data owners can mend it."""
    c = _cleaned(spark, tables_dir)
    return suggestions.orphan_key_suggestions(c["customers"], c["products"], c["orders"], c["order_items"])


# --- periods ---------------------------------------------------------------


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day, how many customers bought in the last day, week, four weeks and quarter, and how many were won and lost."""
    return periods.active_customers(_facts(spark, tables_dir))


def orders_by_product_and_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct orders per product, month and both, added up from stored daily sets of orders."""
    facts = session.materialize(_facts(spark, tables_dir))
    return periods.orders_by_product_and_month(_published(spark, tables_dir, periods.order_sets(facts), "gold_order_sets", []))


def delivery_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each delivered file's values are from those of all earlier files."""
    counts = shifts.value_counts({entity: _raw(spark, tables_dir, entity) for entity in shifts.COMPARED}, REPORT_NAME)
    return shifts.delivery_shifts(session.materialize(counts))


def period_estimates(spark: SparkSession, tables_dir: str, spans: list[tuple[str, str]] | None = None) -> DataFrame:
    """Estimated buyers and order values for any periods, from a small daily summary that is published first.

    ``spans`` lists first and last days; by default all runs of whole months from January 2025 to June 2026.
    """
    facts = session.materialize(_facts(spark, tables_dir))
    daily = periods.daily_estimates(facts, analytics.order_net_totals(facts))
    daily = _published(spark, tables_dir, daily, "gold_daily_estimates", [])
    if spans is None:
        months = spark.range(18).select(F.add_months(F.lit("2025-01-01").cast("date"), F.col("id").cast("int")).alias("first_day"))
        later = F.sequence("first_day", F.lit("2026-06-01").cast("date"), F.expr("INTERVAL 1 MONTH"))
        wanted = months.select("first_day", F.explode(later).alias("month")).select("first_day", F.last_day("month").alias("last_day"))
    else:
        wanted = spark.createDataFrame(spans, "first_day string, last_day string").select(*[F.col(c).cast("date") for c in ("first_day", "last_day")])
    return periods.period_estimates(daily, wanted)


# --- analytics -----------------------------------------------------------


def discount_leakage_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount given away per channel and month, to see where promotions cost most."""
    return analytics.discount_leakage_by_channel(_facts(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought in the same orders, and how much more often than by chance."""
    return analytics.products_bought_together(_facts(spark, tables_dir))


def store_vs_web_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket size and value per sales channel, store deliveries included."""
    return analytics.store_vs_web_basket(_facts(spark, tables_dir).unionByName(_store_facts(spark, tables_dir)))


# Last day of complete figures.
LAST_KNOWN_DAY = "2026-06-30"


def sales_forecast(spark: SparkSession, tables_dir: str, last_day: str = LAST_KNOWN_DAY) -> DataFrame:
    """Daily net sales per channel for the next four weeks, and for the last four known weeks as a test."""
    return forecast.sales_forecast(marts.daily_sales(_facts(spark, tables_dir)), last_day)



def country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales per customer country, month and currency, with active customers."""
    return analytics.country_sales(_facts(spark, tables_dir))


def category_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales per day, product category and currency."""
    return analytics.category_daily_sales(_facts(spark, tables_dir))


def monthly_channel_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales per calendar month, sales channel and currency."""
    return analytics.monthly_channel_sales(_facts(spark, tables_dir))


def discount_band_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross value, net value and discount given away per discount level."""
    return analytics.discount_band_sales(_facts(spark, tables_dir))


def price_deviation_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction prices of completed sales against each cleaned list price."""
    return analytics.price_deviation_by_product(
        _facts(spark, tables_dir), _clean(spark, tables_dir, "products")
    )


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by month of first completed order, and their activity in later months."""
    return analytics.customer_cohorts(_facts(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many completed orders have one, two, three or more lines."""
    return analytics.basket_size_distribution(_facts(spark, tables_dir))


def top_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products by net revenue within each category and currency."""
    return analytics.top_products_by_category(_facts(spark, tables_dir))


def products_never_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products that appear in no completed sale."""
    return analytics.products_never_sold(_clean(spark, tables_dir, "products"), _facts(spark, tables_dir))


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who have no order of any status."""
    return analytics.customers_without_orders(
        _clean(spark, tables_dir, "customers"), _clean(spark, tables_dir, "orders")
    )


def repeat_customer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, buyers and the share that came back for a second completed order."""
    return analytics.repeat_customer_share(_facts(spark, tables_dir))


def line_amount_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact line checked against an exact recalculation, and the error of rounding after summing."""
    return analytics.line_amount_audit(_facts(spark, tables_dir))


def order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders per day, status and channel, every status kept."""
    return analytics.order_status_summary(_clean(spark, tables_dir, "orders"))


def order_net_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each completed order's total as the sum of its per-line rounded amounts."""
    return analytics.order_net_totals(_facts(spark, tables_dir))


def cancellation_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each product's orders that were cancelled."""
    return analytics.cancellation_rate_by_product(
        _clean(spark, tables_dir, "order_items"), _clean(spark, tables_dir, "orders")
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the order instant its records arrive, to size refresh windows."""
    return analytics.late_arrivals(_raw(spark, tables_dir, "orders"))


def arrival_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files and records per feed and arrival day, over all files."""
    raw = {REPORT_NAME[e]: _raw(spark, tables_dir, e) for e in clean.CLEANERS}
    return analytics.arrival_volume(raw)


def approx_distinct_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying customers per day, with exact line counts."""
    return analytics.approx_distinct_customers_daily(_facts(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order value per currency."""
    return analytics.approx_order_value_quantiles(analytics.order_net_totals(_facts(spark, tables_dir)))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter products of completed sales, for skew-aware planning."""
    return analytics.approx_top_products(_facts(spark, tables_dir))


# --- lineage and replays -------------------------------------------------


def file_lineage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct records and repeated copies per delivered file."""
    raw = {REPORT_NAME[e]: _raw(spark, tables_dir, e) for e in clean.CLEANERS}
    return lineage.file_lineage_counts(raw)


def replay_collapse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: raw rows, cleaned rows, copies that collapse, and conflicting keys."""
    normalised = {
        REPORT_NAME[e]: clean.NORMALISERS[e](_raw(spark, tables_dir, e)) for e in clean.CLEANERS
    }
    return lineage.replay_collapse_counts(normalised)


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by more than one cleaned row, with the columns that disagree."""
    return lineage.key_conflicts(_by_report_name(_cleaned(spark, tables_dir)))


# Reporting cut-off: the close of the order period; later files restate it.
RESTATEMENT_CUTOFF = "2026-07-01T00:00:00Z"


def late_data_restatements(
    spark: SparkSession, tables_dir: str, cutoff: str = RESTATEMENT_CUTOFF
) -> DataFrame:
    """Daily figures changed by files that arrived after ``cutoff``."""
    session.configure(spark)
    limit = F.lit(cutoff).cast("timestamp")

    def cleaned(before: bool) -> dict[str, DataFrame]:
        raw = {entity: read_raw(spark, tables_dir, entity) for entity in clean.CLEANERS}
        return clean.clean_for_sales({e: df.where(F.col("file_time") <= limit) if before else df for e, df in raw.items()})

    def daily(frames: dict[str, DataFrame]) -> DataFrame:
        return marts.daily_sales(
            marts.sales_lines(frames["order_items"], frames["orders"], frames["customers"], frames["products"])
        )

    return lineage.restatements(daily(cleaned(True)), daily(cleaned(False)))


# --- reconciliation ------------------------------------------------------


def row_count_audit(
    spark: SparkSession, tables_dir: str, expected: dict[str, int] | None = None
) -> DataFrame:
    """Bronze and silver row counts next to user-supplied expected counts."""
    tables = {}
    for entity in clean.CLEANERS:
        raw = _raw(spark, tables_dir, entity)
        tables[f"bronze_{entity}"] = raw
        tables[f"silver_{entity}"] = clean.CLEANERS[entity](raw)
    return reconcile.row_count_audit(tables, expected)


def control_totals(
    spark: SparkSession,
    tables_dir: str,
    expected_completed_orders: int | None = None,
    expected_net_sales: Decimal | str | None = None,
) -> DataFrame:
    """Headline completed-order count and net sales next to expected figures."""
    return reconcile.control_totals(_facts(spark, tables_dir), expected_completed_orders, expected_net_sales)


def acceptance_check(
    spark: SparkSession, tables_dir: str, expected: dict[str, Decimal | int | str] = validation.SAMPLE_FIGURES
) -> DataFrame:
    """Every headline figure next to the expected one, and whether it is met."""
    tables = {}
    for entity in clean.CLEANERS:
        raw = _raw(spark, tables_dir, entity)
        tables |= {f"bronze_{entity}": raw, f"silver_{entity}": clean.CLEANERS[entity](raw)}
    facts = session.materialize(_facts(spark, tables_dir))
    tables |= {
        CHECKS: _checks(spark, tables_dir),
        "gold_sales_lines": facts,
        "gold_daily_sales": marts.daily_sales(facts),
        "gold_product_sales": marts.product_sales(facts),
        "gold_customer_sales": marts.customer_sales(facts),
    }
    return validation.acceptance_check(tables, expected)


def revenue_tie_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact and its three summaries carry the same total revenue.

    The fact is written once and the summaries are built from it.
    """
    facts = session.materialize(_facts(spark, tables_dir))
    return reconcile.revenue_tie_out(
        {
            "gold_sales_lines": facts,
            "gold_daily_sales": marts.daily_sales(facts),
            "gold_product_sales": marts.product_sales(facts),
            "gold_customer_sales": marts.customer_sales(facts),
        }
    )


# --- store deliveries ----------------------------------------------------


def delivery_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each store delivery file's header differs from the declared schema."""
    session.configure(spark)
    return delivery.header_drift(read_delivery_lines(spark, tables_dir))


def store_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily completed store sales from raw store delivery files."""
    return marts.daily_sales(_store_facts(spark, tables_dir))


def _store_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    lines = read_delivery_lines(spark, tables_dir)
    # Rows with rescued data are kept; a record re-sent under another header
    # collapses with its first copy, so the payload does not take part in the dedup.
    no_payload = {RESCUED: F.lit(None).cast("string")}
    store_orders = clean.clean_orders(delivery.bind_records(lines, "orders").withColumns(no_payload))
    store_lines = clean.clean_order_lines(delivery.bind_records(lines, "order_items").withColumns(no_payload))
    buyers, products = _clean(spark, tables_dir, "customers"), _clean(spark, tables_dir, "products")
    return marts.sales_lines(store_lines, store_orders, buyers, products)


# --- reference SQL (DuckDB, over the raw tables registered as views) ------
#
# Independent statements of what the jobs return, used by the test suite.
# The DuckDB session must run in UTC.

_CLEANED_CTES = (
    "WITH customers AS ({c}), products AS ({p}), orders AS ({o}), order_lines AS ({i})".format(
        c=clean.CLEAN_CUSTOMERS_SQL,
        p=clean.CLEAN_PRODUCTS_SQL,
        o=clean.CLEAN_ORDERS_SQL,
        i=clean.CLEAN_ORDER_LINES_SQL,
    )
)
_FACT_CTES = _CLEANED_CTES + ", sales_lines AS ({s})".format(
    s=marts.SALES_LINES_SQL.format(
        order_lines="order_lines", orders="orders", customers="customers", products="products"
    )
)

CLEAN_CUSTOMERS_SQL = clean.CLEAN_CUSTOMERS_SQL
CLEAN_PRODUCTS_SQL = clean.CLEAN_PRODUCTS_SQL
CLEAN_ORDERS_SQL = clean.CLEAN_ORDERS_SQL
CLEAN_ORDER_LINES_SQL = clean.CLEAN_ORDER_LINES_SQL

SALES_LINES_SQL = _FACT_CTES + " SELECT * FROM sales_lines"
DAILY_SALES_SQL = _FACT_CTES + marts.DAILY_SALES_SQL.format(sales_lines="sales_lines")
PRODUCT_SALES_SQL = _FACT_CTES + marts.PRODUCT_SALES_SQL.format(sales_lines="sales_lines")
CUSTOMER_SALES_SQL = _FACT_CTES + marts.CUSTOMER_SALES_SQL.format(sales_lines="sales_lines")

INTEGRITY_CHECKS_SQL = _CLEANED_CTES + integrity.INTEGRITY_CHECKS_SQL.format(
    customers="customers", products="products", orders="orders", order_lines="order_lines"
)
INTEGRITY_REPORT_SQL = (
    _CLEANED_CTES
    + ", checks AS ("
    + integrity.INTEGRITY_CHECKS_SQL.format(
        customers="customers", products="products", orders="orders", order_lines="order_lines"
    )
    + ") SELECT * FROM checks ORDER BY check_name"
)


def _single_check_sql(name: str) -> str:
    return (
        _CLEANED_CTES
        + ", checks AS ("
        + integrity.INTEGRITY_CHECKS_SQL.format(
            customers="customers", products="products", orders="orders", order_lines="order_lines"
        )
        + f") SELECT * FROM checks WHERE check_name = '{name}'"
    )


DUPLICATE_CUSTOMER_KEYS_SQL = _single_check_sql("duplicate_customer_keys")
DUPLICATE_PRODUCT_KEYS_SQL = _single_check_sql("duplicate_product_keys")
DUPLICATE_ORDER_KEYS_SQL = _single_check_sql("duplicate_order_keys")
DUPLICATE_ORDER_LINE_KEYS_SQL = _single_check_sql("duplicate_order_line_keys")
ORDERS_WITHOUT_CUSTOMERS_SQL = _single_check_sql("orders_without_customers")
LINES_WITHOUT_ORDERS_SQL = _single_check_sql("lines_without_orders")
LINES_WITHOUT_PRODUCTS_SQL = _single_check_sql("lines_without_products")
ORDERS_WITHOUT_LINES_SQL = _single_check_sql("orders_without_lines")
ORDERS_BEFORE_CUSTOMER_CREATION_SQL = _single_check_sql("orders_before_customer_creation")

RULE_VIOLATION_REPORT_SQL = _CLEANED_CTES + """
SELECT 'customers' AS dataset, r.rule, r.n AS violation_count FROM (
  SELECT unnest([
    {'rule': 'valid_customer_id', 'n': count(*) FILTER (WHERE NOT coalesce(customer_id <> '', false))},
    {'rule': 'valid_customer_name', 'n': count(*) FILTER (WHERE NOT coalesce(customer_name <> '', false))},
    {'rule': 'valid_email', 'n': count(*) FILTER (WHERE NOT coalesce(email LIKE '%_@_%._%', false))},
    {'rule': 'valid_country', 'n': count(*) FILTER (WHERE NOT coalesce(country_code IN ('NL','DE','BE','FR'), false))},
    {'rule': 'valid_created_at', 'n': count(*) FILTER (WHERE created_at IS NULL)},
    {'rule': 'valid_source_schema', 'n': 0}
  ], recursive := true) FROM customers) r
UNION ALL
SELECT 'products', r.rule, r.n FROM (
  SELECT unnest([
    {'rule': 'valid_product_id', 'n': count(*) FILTER (WHERE NOT coalesce(product_id <> '', false))},
    {'rule': 'valid_product_name', 'n': count(*) FILTER (WHERE NOT coalesce(product_name <> '', false))},
    {'rule': 'valid_category', 'n': count(*) FILTER (WHERE NOT coalesce(category <> '', false))},
    {'rule': 'valid_price', 'n': count(*) FILTER (WHERE NOT coalesce(list_price > 0, false))},
    {'rule': 'valid_currency', 'n': count(*) FILTER (WHERE NOT coalesce(currency = 'EUR', false))},
    {'rule': 'valid_source_schema', 'n': 0}
  ], recursive := true) FROM products) r
UNION ALL
SELECT 'orders', r.rule, r.n FROM (
  SELECT unnest([
    {'rule': 'valid_order_id', 'n': count(*) FILTER (WHERE NOT coalesce(order_id <> '', false))},
    {'rule': 'valid_customer_id', 'n': count(*) FILTER (WHERE NOT coalesce(customer_id <> '', false))},
    {'rule': 'valid_order_time', 'n': count(*) FILTER (WHERE order_timestamp IS NULL)},
    {'rule': 'valid_status', 'n': count(*) FILTER (WHERE NOT coalesce(order_status IN ('COMPLETED','CANCELLED','PENDING'), false))},
    {'rule': 'valid_channel', 'n': count(*) FILTER (WHERE NOT coalesce(sales_channel IN ('WEB','MOBILE','STORE'), false))},
    {'rule': 'valid_currency', 'n': count(*) FILTER (WHERE NOT coalesce(currency = 'EUR', false))},
    {'rule': 'valid_source_schema', 'n': 0}
  ], recursive := true) FROM orders) r
UNION ALL
SELECT 'order_lines', r.rule, r.n FROM (
  SELECT unnest([
    {'rule': 'valid_order_id', 'n': count(*) FILTER (WHERE NOT coalesce(order_id <> '', false))},
    {'rule': 'valid_line_number', 'n': count(*) FILTER (WHERE NOT coalesce(line_number > 0, false))},
    {'rule': 'valid_product_id', 'n': count(*) FILTER (WHERE NOT coalesce(product_id <> '', false))},
    {'rule': 'valid_quantity', 'n': count(*) FILTER (WHERE NOT coalesce(quantity > 0, false))},
    {'rule': 'valid_unit_price', 'n': count(*) FILTER (WHERE NOT coalesce(unit_price > 0, false))},
    {'rule': 'valid_discount', 'n': count(*) FILTER (WHERE NOT coalesce(discount_pct BETWEEN 0 AND 100, false))},
    {'rule': 'valid_source_schema', 'n': 0}
  ], recursive := true) FROM order_lines) r
"""

COUNTRY_SALES_SQL = _FACT_CTES + """
SELECT country_code, CAST(date_trunc('month', order_date) AS DATE) AS month, currency,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS order_count,
       CAST(sum(net_sales_amount) AS DECIMAL(28,2)) AS net_sales_amount
FROM sales_lines GROUP BY 1, 2, 3
"""

CATEGORY_DAILY_SALES_SQL = _FACT_CTES + """
SELECT order_date, category, currency, count(DISTINCT order_id) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(net_sales_amount) AS DECIMAL(28,2)) AS net_sales_amount
FROM sales_lines GROUP BY 1, 2, 3
"""

MONTHLY_CHANNEL_SALES_SQL = _FACT_CTES + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sales_channel, currency,
       count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(net_sales_amount) AS DECIMAL(28,2)) AS net_sales_amount
FROM sales_lines GROUP BY 1, 2, 3
"""

DISCOUNT_BAND_SALES_SQL = _FACT_CTES + """
SELECT discount_pct, count(*) AS line_rows, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(CAST(round(quantity * unit_price, 2) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS gross_amount,
       CAST(sum(net_sales_amount) AS DECIMAL(28,2)) AS net_sales_amount,
       CAST(sum(CAST(round(quantity * unit_price, 2) AS DECIMAL(18,2))) - sum(net_sales_amount)
            AS DECIMAL(28,2)) AS discount_amount
FROM sales_lines GROUP BY 1
"""

ORDER_NET_TOTALS_SQL = _FACT_CTES + """
SELECT order_id, order_date, customer_id, currency, count(*) AS line_rows,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(net_sales_amount) AS DECIMAL(28,2)) AS net_sales_amount
FROM sales_lines GROUP BY 1, 2, 3, 4
"""

ORDER_STATUS_SUMMARY_SQL = _CLEANED_CTES + """
SELECT CAST(order_timestamp AS DATE) AS order_date, order_status, sales_channel,
       count(DISTINCT order_id) AS order_count
FROM orders GROUP BY 1, 2, 3
"""

PENDING_ORDER_VALUE_SQL = _CLEANED_CTES + """
, pending AS ({s})
SELECT order_date, sales_channel, currency, count(DISTINCT order_id) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(net_sales_amount) AS DECIMAL(28,2)) AS net_amount
FROM pending GROUP BY 1, 2, 3
""".format(
    s=marts.SALES_LINES_SQL.format(
        order_lines="order_lines", orders="orders", customers="customers", products="products"
    ).replace("'COMPLETED'", "'PENDING'")
)

CUSTOMERS_WITHOUT_ORDERS_SQL = _CLEANED_CTES + """
SELECT DISTINCT customer_id, customer_name, country_code, created_at FROM customers c
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.customer_id = c.customer_id)
"""

PRODUCTS_NEVER_SOLD_SQL = _FACT_CTES + """
SELECT DISTINCT product_id, product_name, category, list_price FROM products p
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales_lines s WHERE s.product_id = p.product_id)
"""

REPEAT_CUSTOMER_SHARE_SQL = _FACT_CTES + """
SELECT country_code, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM (SELECT country_code, customer_id, count(DISTINCT order_id) AS n FROM sales_lines
      WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2)
GROUP BY 1
"""

BASKET_SIZE_DISTRIBUTION_SQL = _FACT_CTES + """
, baskets AS (SELECT order_id, count(DISTINCT line_number) AS basket_size FROM sales_lines
              WHERE order_id IS NOT NULL GROUP BY 1)
SELECT CAST(basket_size AS BIGINT) AS basket_size, count(*) AS orders,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM baskets) AS share
FROM baskets GROUP BY 1
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = _FACT_CTES + """
SELECT category, currency, CAST(rank AS INTEGER) AS rank, product_id, net_sales_amount FROM (
  SELECT category, currency, product_id, revenue AS net_sales_amount,
         row_number() OVER (PARTITION BY category, currency ORDER BY revenue DESC, product_id) AS rank
  FROM (SELECT category, currency, product_id, CAST(sum(net_sales_amount) AS DECIMAL(28,2)) AS revenue
        FROM sales_lines WHERE product_id IS NOT NULL AND net_sales_amount IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 10
"""

LINE_AMOUNT_AUDIT_SQL = _FACT_CTES + """
SELECT count(*) AS line_rows,
       count(*) FILTER (WHERE net_sales_amount IS DISTINCT FROM
         CAST(round(quantity * unit_price * (1 - discount_pct * 0.01), 2) AS DECIMAL(18,2))) AS mismatched_rows,
       CAST(sum(net_sales_amount) AS DECIMAL(38,2)) AS per_line_total,
       CAST(round(sum(quantity * unit_price * (1 - discount_pct * 0.01)), 2) AS DECIMAL(38,2)) AS after_sum_total,
       CAST(sum(net_sales_amount) - round(sum(quantity * unit_price * (1 - discount_pct * 0.01)), 2)
            AS DECIMAL(38,2)) AS rounding_gap
FROM sales_lines
"""

CANCELLATION_RATE_BY_PRODUCT_SQL = _CLEANED_CTES + """
SELECT product_id, count(DISTINCT i.order_id) AS orders,
       count(DISTINCT i.order_id) FILTER (WHERE o.order_status = 'CANCELLED') AS cancelled_orders,
       CAST(count(DISTINCT i.order_id) FILTER (WHERE o.order_status = 'CANCELLED') AS DOUBLE)
         / count(DISTINCT i.order_id) AS cancel_rate
FROM order_lines i JOIN orders o ON i.order_id = o.order_id
WHERE o.order_status IN ('COMPLETED', 'CANCELLED', 'PENDING') AND product_id IS NOT NULL
GROUP BY 1
"""

PRICE_DEVIATION_BY_PRODUCT_SQL = _FACT_CTES + """
SELECT s.product_id, p.list_price, count(*) AS line_rows, min(s.unit_price) AS min_unit_price,
       max(s.unit_price) AS max_unit_price,
       count(*) FILTER (WHERE s.unit_price < p.list_price) AS below_list,
       count(*) FILTER (WHERE s.unit_price > p.list_price) AS above_list
FROM sales_lines s JOIN products p ON s.product_id = p.product_id GROUP BY 1, 2
"""

CUSTOMER_COHORTS_SQL = _FACT_CTES + """
, rows AS (SELECT * FROM sales_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
, cohorts AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
              FROM rows GROUP BY 1)
SELECT c.cohort_month, CAST(date_trunc('month', r.order_date) AS DATE) AS activity_month, r.currency,
       count(DISTINCT r.customer_id) AS active_customers, count(DISTINCT r.order_id) AS order_count,
       CAST(sum(r.net_sales_amount) AS DECIMAL(28,2)) AS net_sales_amount
FROM rows r JOIN cohorts c ON r.customer_id = c.customer_id GROUP BY 1, 2, 3
"""

CONTROL_TOTALS_SQL = _FACT_CTES + """
SELECT count(DISTINCT order_id) AS completed_order_count,
       CAST(NULL AS BIGINT) AS expected_completed_order_count,
       CAST(sum(net_sales_amount) AS DECIMAL(18,2)) AS net_sales_amount,
       CAST(NULL AS DECIMAL(18,2)) AS expected_net_sales_amount
FROM sales_lines
"""

REVENUE_TIE_OUT_SQL = _FACT_CTES + """
SELECT 'gold_sales_lines' AS dataset, CAST(sum(net_sales_amount) AS DECIMAL(38,2)) AS net_sales_amount FROM sales_lines
UNION ALL SELECT 'gold_daily_sales', CAST(sum(net_sales_amount) AS DECIMAL(38,2)) FROM sales_lines
UNION ALL SELECT 'gold_product_sales', CAST(sum(net_sales_amount) AS DECIMAL(38,2)) FROM sales_lines
UNION ALL SELECT 'gold_customer_sales', CAST(sum(net_sales_amount) AS DECIMAL(38,2)) FROM sales_lines
"""

ROW_COUNT_AUDIT_SQL = _CLEANED_CTES + """
SELECT 'bronze_customers' AS dataset, (SELECT count(*) FROM raw_customers) AS actual_count, CAST(NULL AS BIGINT) AS expected_count
UNION ALL SELECT 'bronze_products', (SELECT count(*) FROM raw_products), NULL
UNION ALL SELECT 'bronze_orders', (SELECT count(*) FROM raw_orders), NULL
UNION ALL SELECT 'bronze_order_items', (SELECT count(*) FROM raw_order_lines), NULL
UNION ALL SELECT 'silver_customers', (SELECT count(*) FROM customers), NULL
UNION ALL SELECT 'silver_products', (SELECT count(*) FROM products), NULL
UNION ALL SELECT 'silver_orders', (SELECT count(*) FROM orders), NULL
UNION ALL SELECT 'silver_order_items', (SELECT count(*) FROM order_lines), NULL
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(date_diff('day', CAST(ts AS DATE), CAST(timezone('UTC', file_time) AS DATE)) AS INTEGER)
         AS delay_days,
       count(*) AS order_rows, count(DISTINCT trim(order_id, ' ')) AS distinct_orders,
       count(DISTINCT source_file) AS files
FROM (SELECT *, CASE WHEN regexp_matches(order_timestamp, '^\\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ]|\\s*$)')
               THEN timezone('UTC', try_cast(trim(order_timestamp) AS TIMESTAMPTZ)) END AS ts
      FROM raw_orders)
WHERE ts IS NOT NULL GROUP BY 1
"""

FILE_LINEAGE_COUNTS_SQL = """
SELECT 'customers' AS entity, source_file, timezone('UTC', max(file_time)) AS file_time, count(*) AS row_count,
       count(DISTINCT (customer_id, customer_name, email, country_code, city, created_at)) AS distinct_rows,
       count(*) - count(DISTINCT (customer_id, customer_name, email, country_code, city, created_at)) AS repeated_rows
FROM raw_customers GROUP BY source_file
UNION ALL
SELECT 'products', source_file, timezone('UTC', max(file_time)), count(*),
       count(DISTINCT (product_id, product_name, category, list_price, currency)),
       count(*) - count(DISTINCT (product_id, product_name, category, list_price, currency))
FROM raw_products GROUP BY source_file
UNION ALL
SELECT 'orders', source_file, timezone('UTC', max(file_time)), count(*),
       count(DISTINCT (order_id, customer_id, order_timestamp, order_status, sales_channel, currency)),
       count(*) - count(DISTINCT (order_id, customer_id, order_timestamp, order_status, sales_channel, currency))
FROM raw_orders GROUP BY source_file
UNION ALL
SELECT 'order_lines', source_file, timezone('UTC', max(file_time)), count(*),
       count(DISTINCT (order_id, line_number, product_id, quantity, unit_price, discount_pct)),
       count(*) - count(DISTINCT (order_id, line_number, product_id, quantity, unit_price, discount_pct))
FROM raw_order_lines GROUP BY source_file
"""

REPLAY_COLLAPSE_COUNTS_SQL = _CLEANED_CTES + """
SELECT 'customers' AS entity, (SELECT count(*) FROM raw_customers) AS raw_rows,
       (SELECT count(*) FROM customers) AS clean_rows,
       (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM customers) AS collapsed_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY 1 HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM products),
       (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM products),
       (SELECT count(*) FROM (SELECT product_id FROM products GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM orders),
       (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM orders),
       (SELECT count(*) FROM (SELECT order_id FROM orders GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT 'order_lines', (SELECT count(*) FROM raw_order_lines), (SELECT count(*) FROM order_lines),
       (SELECT count(*) FROM raw_order_lines) - (SELECT count(*) FROM order_lines),
       (SELECT count(*) FROM (SELECT order_id, line_number FROM order_lines GROUP BY 1, 2 HAVING count(*) > 1))
"""


# --- synthetic data ------------------------------------------------------


def _synth_sizes(spark: SparkSession, tables_dir: str) -> dict[str, int]:
    session.configure(spark)
    return {
        "customers": synth.distinct_ids(_raw(spark, tables_dir, "customers"), "customer_id"),
        "products": synth.distinct_ids(_raw(spark, tables_dir, "products"), "product_id"),
        "orders": synth.distinct_ids(_raw(spark, tables_dir, "orders"), "order_id"),
    }


def synth_customers(spark: SparkSession, tables_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """Fictional customers, by default as many as the raw feed has distinct ids."""
    session.configure(spark)
    n = n or synth.distinct_ids(_raw(spark, tables_dir, "customers"), "customer_id")
    return synth.customers(spark, n, seed)


def synth_products(spark: SparkSession, tables_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """A fictional catalogue, by default as large as the raw catalogue."""
    session.configure(spark)
    n = n or synth.distinct_ids(_raw(spark, tables_dir, "products"), "product_id")
    return synth.products(spark, n, seed)


def synth_orders(spark: SparkSession, tables_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """Fictional orders over the generated customers."""
    sizes = _synth_sizes(spark, tables_dir)
    return synth.orders(spark, n or sizes["orders"], sizes["customers"], seed)


def synth_order_lines(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Fictional order lines for the generated orders and products."""
    sizes = _synth_sizes(spark, tables_dir)
    prods = synth.products(spark, sizes["products"], seed)
    orders = synth.orders(spark, sizes["orders"], sizes["customers"], seed)
    return synth.order_lines(orders, prods, sizes["products"], seed)

# Customer records and updates, normalised, with lineage.
_RECORDS = "records AS (WITH raw_customers AS (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM raw_customer_updates) " + (
    clean.CLEAN_CUSTOMERS_SQL.replace("SELECT DISTINCT", "SELECT source_file, file_time,", 1) + ")"
)

CUSTOMER_HISTORY_SQL = (
    "WITH " + _RECORDS + """
, starts AS (
  SELECT customer_id, customer_name, email, country_code, city, created_at, min(file_time) AS valid_from
  FROM records WHERE customer_id <> '' GROUP BY ALL
), kept AS (
  SELECT * FROM starts QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from
    ORDER BY customer_name DESC NULLS LAST, email DESC NULLS LAST, country_code DESC NULLS LAST,
             city DESC NULLS LAST, created_at DESC NULLS LAST) = 1
)
SELECT k.*, min(l.valid_from) AS valid_to, count(l.valid_from) = 0 AS is_current
FROM kept k LEFT JOIN kept l ON l.customer_id = k.customer_id AND l.valid_from > k.valid_from GROUP BY ALL
"""
)

CUSTOMER_COUNTRY_DRIFT_SQL = (
    "WITH " + _RECORDS + """
, versions AS (
  SELECT customer_id, country_code, city, min(file_time) AS first_arrival, max(file_time) AS last_arrival,
         list_sort(list(DISTINCT source_file)) AS source_files
  FROM records WHERE customer_id <> '' GROUP BY ALL
)
SELECT *, coalesce((SELECT list_sort(list(DISTINCT upper(trim(sender_region, ' ')))) FROM delivery_files d
                    WHERE list_contains(v.source_files, d.source_file) AND sender_region IS NOT NULL), []) AS sender_regions
FROM versions v WHERE customer_id IN (SELECT customer_id FROM versions GROUP BY ALL HAVING count(*) > 1)
"""
)

CUSTOMER_RFM_SCORES_SQL = (
    _CLEANED_CTES + """
, pairs AS (
  SELECT o.customer_id, o.currency, o.order_id, CAST(o.order_timestamp AS DATE) AS day,
         CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT) * (10000 - CAST(discount_pct * 100 AS HUGEINT)) AS exact
  FROM order_lines l JOIN orders o USING (order_id)
  WHERE order_status = 'COMPLETED' AND o.customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
), totals AS (
  SELECT customer_id, currency, max(day) AS last_order_date, count(DISTINCT order_id) AS order_count,
         CAST(sum(sign(exact) * ((abs(exact) + 5000) // 10000)) / 100 AS DECIMAL(28,2)) AS net_sales_amount
  FROM pairs GROUP BY ALL
)
SELECT *,
  CAST(1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER (PARTITION BY currency) AS INT),
  CAST(1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY order_count NULLS FIRST) - 1) // count(*) OVER (PARTITION BY currency) AS INT),
  CAST(1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY net_sales_amount NULLS FIRST) - 1) // count(*) OVER (PARTITION BY currency) AS INT)
FROM totals
"""
)

DISCOUNT_LEAKAGE_BY_CHANNEL_SQL = _FACT_CTES + """
, months AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sales_channel, currency,
         CAST(sum(quantity * CAST(unit_price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS gross, CAST(sum(net_sales_amount) AS DECIMAL(28,2)) AS net
  FROM sales_lines WHERE net_sales_amount IS NOT NULL GROUP BY ALL
)
SELECT month, sales_channel, currency, gross, gross - net, CAST(gross - net AS DOUBLE) / nullif(CAST(gross AS DOUBLE), 0) FROM months
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _FACT_CTES + """
, n AS (SELECT product_id, count(DISTINCT order_id) AS orders FROM sales_lines GROUP BY ALL)
SELECT a.product_id, b.product_id, count(DISTINCT a.order_id), any_value(x.orders), any_value(y.orders),
       CAST(count(DISTINCT a.order_id) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM sales_lines)
         / (any_value(x.orders) * any_value(y.orders))
FROM sales_lines a JOIN sales_lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n x ON x.product_id = a.product_id JOIN n y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""

HISTORICAL_SALES_LINES_SQL = (
    _CLEANED_CTES + ", history AS (" + CUSTOMER_HISTORY_SQL + """)
, dated AS (
  SELECT o.*, h.customer_name, h.country_code, h.city, h.valid_from,
         (SELECT country_code FROM history c WHERE c.customer_id = h.customer_id AND c.is_current) AS current_country_code
  FROM orders o JOIN history h USING (customer_id)
  WHERE order_status = 'COMPLETED'
  QUALIFY row_number() OVER (PARTITION BY o ORDER BY coalesce(valid_from <= order_timestamp, false) DESC,
    CASE WHEN valid_from <= order_timestamp THEN -epoch_us(valid_from) ELSE epoch_us(valid_from) END) = 1
)
SELECT d.order_id, line_number, CAST(order_timestamp AS DATE) AS order_date, customer_id, customer_name, country_code, city, valid_from,
       current_country_code, product_id, p.category, sales_channel, d.currency, quantity, net_sales_amount
FROM dated d JOIN (
  SELECT *, CAST(CAST(sign(exact) * ((abs(exact) + 5000) // 10000) AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) AS net_sales_amount
  FROM (SELECT *, CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT) * (10000 - CAST(discount_pct * 100 AS HUGEINT)) AS exact FROM order_lines)
) i USING (order_id) JOIN products p USING (product_id)
"""
)

ORPHAN_KEY_SUGGESTIONS_SQL = (
    _CLEANED_CTES + """
, orphans AS (
  SELECT 'orders_without_customers' AS check_name, customer_id AS id, count(*) AS n FROM orders WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY ALL
  UNION ALL
  SELECT 'lines_without_orders', order_id, count(*) FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM orders WHERE order_id IS NOT NULL) GROUP BY ALL
  UNION ALL
  SELECT 'lines_without_products', product_id, count(*) FROM order_lines WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY ALL
), known AS (
  SELECT DISTINCT 'orders_without_customers' AS check_name, customer_id AS id FROM customers
  UNION ALL SELECT DISTINCT 'lines_without_orders', order_id FROM orders
  UNION ALL SELECT DISTINCT 'lines_without_products', product_id FROM products
)
SELECT check_name, o.id AS orphan_id, k.id AS candidate_id, n AS orphan_rows, count(*) OVER (PARTITION BY check_name, o.id) AS candidates
FROM orphans o JOIN known k USING (check_name)
WHERE o.id <> '' AND k.id <> '' AND abs(length(o.id) - length(k.id)) <= 1 AND damerau_levenshtein(o.id, k.id) = 1
"""
)

ACTIVE_CUSTOMERS_SQL = (
    _FACT_CTES + """
, bought AS (SELECT DISTINCT customer_id, order_date AS day FROM sales_lines WHERE order_date IS NOT NULL)
, firsts AS (SELECT customer_id, min(day) AS first_day FROM bought GROUP BY ALL)
SELECT d.day AS activity_date,
       count(DISTINCT customer_id) FILTER (WHERE b.day = d.day) AS active_1,
       count(DISTINCT customer_id) FILTER (WHERE b.day > d.day - 7) AS active_7,
       count(DISTINCT customer_id) FILTER (WHERE b.day > d.day - 28) AS active_28,
       count(DISTINCT customer_id) AS active_91,
       count(DISTINCT customer_id) FILTER (WHERE b.day > d.day - 28 AND first_day > d.day - 28) AS new_28,
       count(DISTINCT customer_id) FILTER (WHERE b.day BETWEEN d.day - 55 AND d.day - 28)
         - count(DISTINCT customer_id) FILTER (WHERE b.day BETWEEN d.day - 55 AND d.day - 28 AND EXISTS (
             SELECT 1 FROM bought r WHERE r.customer_id = b.customer_id AND r.day > d.day - 28 AND r.day <= d.day)) AS lost_28
FROM (SELECT DISTINCT day FROM bought) d JOIN bought b ON b.day <= d.day AND b.day > d.day - 91 JOIN firsts USING (customer_id)
GROUP BY ALL
"""
)

ORDERS_BY_PRODUCT_AND_MONTH_SQL = (
    _FACT_CTES + """
, dated AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM sales_lines)
SELECT 'product and month' AS level, product_id, month, currency, count(DISTINCT order_id) AS order_count FROM dated GROUP BY ALL
UNION ALL SELECT 'product', product_id, NULL, currency, count(DISTINCT order_id) FROM dated GROUP BY ALL
UNION ALL SELECT 'month', NULL, month, currency, count(DISTINCT order_id) FROM dated GROUP BY ALL
"""
)
