"""What cleaning did to each table, in words, with the values it used."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession

from lens.plans.cleaning import (MEDIAN_BELOW_PCT, PARALLEL_TABLES, PRODUCT_RENAMES, CleanPlan,
                                 apply_cleaning, plan_cleaning)
from lens.sources.tables import MARKETPLACE_TABLES, Sources

COMMENT = "review_comment_message"
#: What the table's own rule removes, for tables whose rule removes rows.
REMOVED = {"products": "products with invalid dimensions", "shop_orders": "orders with invalid dates"}


def _rounded(value: float, digits: int) -> str:
    """``value`` with so many decimals, halves rounded away from zero."""
    return str(Decimal(str(value)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def column_actions(plan: CleanPlan) -> list[str]:
    """One line for each column that was dropped or filled."""
    lines = []
    for column, percent in plan.missing.items():
        if column in plan.dropped:
            lines.append(f"Dropped column '{column}' ({_rounded(percent, 1)}% missing)")
        elif plan.fills.get(column) is None:
            continue
        elif column not in plan.to_double:
            lines.append(f"Filled missing values in '{column}' with mode ('{plan.fills[column]:%Y-%m-%d %H:%M:%S}')")
        elif percent < MEDIAN_BELOW_PCT:
            lines.append(f"Filled missing values in '{column}' with median ({_rounded(plan.fills[column], 2)})")
        else:
            lines.append(f"Filled missing values in '{column}' with 0")
    return lines


def table_actions(src: Sources, table: str) -> list[str]:
    """All lines of one table, in the order in which cleaning works."""
    plan, distinct = plan_cleaning(src, table)
    n_distinct = distinct.count()
    repeated = plan.rows_before - n_distinct
    lines = [f"Removed {repeated} duplicate rows"] if repeated else []
    lines += column_actions(plan)
    if table == "products":
        lines += [f"Fixed column name: '{old}' → '{new}'" for old, new in PRODUCT_RENAMES.items() if old in distinct.columns]
    if table in REMOVED and (removed := n_distinct - apply_cleaning(plan, distinct).count()):
        lines.append(f"Removed {removed} {REMOVED[table]}")
    if table == "order_reviews":
        lines.append(f"Added review length analysis using '{COMMENT}'" if COMMENT in distinct.columns
                     else "No review comment column found - added placeholder fields")
    return lines


def cleaning_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning removes, drops, fills and renames in each marketplace table, line by line."""
    src = Sources(spark, data_dir)
    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        lines = pool.map(lambda table: table_actions(src, table), MARKETPLACE_TABLES)
        rows = [(table, seq, line) for table, found in zip(MARKETPLACE_TABLES, lines) for seq, line in enumerate(found, 1)]
    return spark.createDataFrame(rows, "table_name string, seq int, action string")
