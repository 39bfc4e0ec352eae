"""The hourly full refresh: reload the sources and rebuild every derived table.

Cleaned tables are written by the cleaning job; the enriched order lines are
written once and every sales, geography and customer report reads that
written copy instead of re-running the line joins; each report is written
next to it. The payment, delivery and review-text sections then rebuild and
write their reports. The result lists the written tables with their row counts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from lens.plans import customers, geo, orders, reviews, sales
from lens.plans.cleaning import clean_all, overall_row
from lens.plans.delivery_anomaly import DeliveryAnomalies
from lens.plans.enrich import order_lines, wide_order_lines
from lens.plans.payment_anomaly import PaymentAnomalies
from lens.plans.review_text import ReviewText
from lens.session import work_path
from lens.sources.sinks import stage
from lens.sources.tables import Sources

JOB = "full_refresh"


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    written: list[tuple[str, str, int]] = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        out = stage(spark, df, JOB, data_dir, name)
        written.append((name, work_path(spark, JOB, data_dir, name), out.count()))
        return out

    report, cleaned = clean_all(spark, data_dir)
    keep("clean_report", report)
    keep("quality_overall", overall_row(report))
    for table, df in cleaned.items():
        written.append((f"clean/{table}", work_path(spark, "clean_tables", data_dir, table),
                        df.count()))
    lines = keep("enriched_order_lines", order_lines(src))
    keep("wide_orders", wide_order_lines(src, lines))
    geo_rows = src.raw("geolocations")
    reports = {
        "kpi_summary": sales.kpi_row(lines, src.order_reviews, src.order_payments),
        "monthly_performance": sales.monthly_rollup(lines),
        "seasonal_revenue": sales.seasonal_rollup(lines),
        "weekday_revenue": sales.weekday_rollup(lines),
        "top_categories_revenue": sales.top_categories(lines),
        "category_price_stats": sales.category_price_table(lines),
        "sellers_per_category": sales.sellers_by_category(lines),
        "daily_trends": sales.daily_rollup(lines),
        "correlation_matrix": sales.correlation_long(lines),
        "delivery_performance_by_category": sales.delivery_by_category(lines),
        "customer_state_rollup": geo.customer_state_table(lines, src.customers, geo_rows),
        "customer_state_rollup_dedup": geo.customer_state_dedup_table(lines, src.customers,
                                                                      geo_rows),
        "customer_state_top15": geo.customer_state_top(lines, src.customers, geo_rows),
        "seller_state_top15": geo.seller_state_top(lines),
        "seller_geo_rollup": geo.seller_geo_table(src.sellers, geo_rows),
        "geo_coverage": geo.coverage_row(lines, src.customers, geo_rows, src.sellers),
        "zip_centroids": geo.zip_centroid_table(geo_rows),
        "loyalty_histogram": customers.loyalty_table(src.shop_orders, src.customers),
        "repeat_customer_rate": customers.repeat_rate_row(src.shop_orders, src.customers),
        "top_customer_cities": customers.top_cities(src.customers),
        "payment_type_counts": orders.payment_type_table(src.order_payments),
        "payment_monthly_trends": orders.payment_month_table(src.order_payments,
                                                             src.shop_orders),
        "review_score_distribution": reviews.score_distribution(src.order_reviews),
        "category_delivery_vs_review": reviews.delivery_vs_review_table(src.order_reviews,
                                                                        lines),
    }
    for name, df in reports.items():
        keep(f"reports/{name}", df)
    # The anomaly sections build their feature tables, detectors and reports
    # from the sources themselves and write them under their own folders; they
    # are independent, so they run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        runs = list(pool.map(lambda section: section(spark, data_dir).run_all().collect(),
                             (PaymentAnomalies, DeliveryAnomalies, ReviewText)))
    for rows in runs:
        written.extend((row["report"], row["path"], row["rows"]) for row in rows)
    return spark.createDataFrame(written, "table_name string, path string, rows bigint")
