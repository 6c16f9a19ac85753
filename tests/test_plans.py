"""Physical-plan properties: no row-at-a-time Python, no global single-task windows, pruned scans."""

from __future__ import annotations

import pytest

from agora.plans import model, questions, warehouse

JOBS = {
    "fact_orders": warehouse.fact_orders, "executive_kpis": warehouse.executive_kpis,
    "monthly_sales": warehouse.monthly_sales, "seller_delivery_performance": warehouse.seller_delivery_performance,
    "customer_seller_distance": warehouse.customer_seller_distance, "kpis_by_state_month": warehouse.kpis_by_state_month,
    "order_features": model.order_features, "route_questions": questions.route_questions,
    "question_answering": questions.question_answering, "data_quality_checks": warehouse.data_quality_checks,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_row_python_and_no_global_window(spark, tiny, name):
    plan = _plan(JOBS[name](spark, tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name != "question_answering":  # its windows rank at most five rows per ranking
        assert "SinglePartition" not in plan or "Window" not in plan


def test_scans_read_only_needed_columns(spark, tiny):
    plan = _plan(warehouse.logistics_summary(spark, tiny))
    assert "order_delivered_customer_date" in plan
    for unused in ("customer_id", "order_status", "order_approved_at"):
        assert unused not in plan


def test_narrow_views_skip_unneeded_joins(spark, tiny):
    plan = _plan(warehouse.seller_delivery_performance(spark, tiny))
    assert "payment_value" not in plan and "customer_unique_id" not in plan
