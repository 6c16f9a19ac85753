"""Every number of the business dashboard, served from a finished warehouse build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import reports
from agora.plans.build import current_build
from agora.plans.layers import Layers, stored_layers

# The stored tables behind the dashboard.
SHOWN_TABLES = ("executive_kpis", "monthly_sales", "category_performance", "state_performance", "fact_orders")


def _numbers(view: str, rows: DataFrame, item: str | None = None) -> DataFrame:
    """One row per number: every column of ``rows`` other than the key ``item`` is a measure."""
    key = F.col(item).cast("string") if item else F.lit("all")
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                         for c in rows.columns if c != item])
    return rows.select(F.lit(view).alias("view"), key.alias("item"), F.inline(measures))


def dashboard_numbers(layers: Layers) -> DataFrame:
    """(view, item, measure, value) of all nine views and the ranking of states by GMV."""
    states, categories, fact = layers.state_performance, layers.category_performance, layers.fact_orders
    return reduce(DataFrame.unionByName, [
        _numbers("executive_kpis", layers.executive_kpis),
        _numbers("monthly_sales", layers.monthly_sales, "purchase_month"),
        _numbers("top_categories", reports.top_categories(categories), "category"),
        _numbers("category_performance", categories, "category"),
        _numbers("state_performance", states, "state"),
        _numbers("top_states", reports.top_states(states, 10).select("state", "gmv"), "state"),
        _numbers("order_status_counts", reports.order_status_counts(fact), "order_status"),
        _numbers("logistics_summary", reports.logistics_summary(fact)),
        _numbers("state_delay_rates", reports.state_delay_rates(states), "state"),
        _numbers("label_readiness", reports.label_readiness(fact)),
    ])


def dashboard_refresh(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The dashboard's numbers from the newest complete build; fails when there is none.

    Only stored metric tables and a few columns of the stored order fact are
    read; nothing is computed from the raw exports again.
    """
    build = current_build(spark, warehouse_root)
    if build is None:
        raise FileNotFoundError(f"no complete warehouse build below {warehouse_root}")
    return dashboard_numbers(stored_layers(spark, build, *SHOWN_TABLES))
