"""Address history and backlog on a few orders built here, where the expected rows can be read off."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from agora.operators.behaviour import customer_address_history
from agora.operators.reports import daily_order_backlog


def test_addresses_hold_until_another_one_is_seen(spark):
    rows = [("o1", "u1", "São X", "SP", "2024-01-01 10:00:00"), ("o2", "u1", "SÃO X", "SP", "2024-01-01 12:00:00"),
            ("o3", "u1", "Rio", "RJ", "2024-01-01 12:00:00"),  # the greater id of this instant counts
            ("o4", "u1", "rio", "RJ", "2024-02-01 00:00:00"), ("o5", "u1", "são x", "SP", "2024-03-01 00:00:00"),
            ("o6", "u1", "", "SP", "2024-04-01 00:00:00"), ("o7", "u2", None, "SP", "2024-04-01 00:00:00"),
            ("o8", None, "Rio", "RJ", "2024-04-01 00:00:00"), ("o9", "u3", "Rio", "RJ", None)]
    orders = spark.createDataFrame(rows, "order_id string, customer_unique_id string, customer_city string, "
                                   "customer_state string, at string").withColumn("order_purchase_ts", F.expr("CAST(at AS timestamp_ntz)"))
    found = customer_address_history(orders).orderBy("valid_from").collect()
    assert [(str(r.valid_from), str(r.valid_to), r.customer_city) for r in found] == [
        ("2024-01-01 10:00:00", "2024-01-01 12:00:00", "são x"), ("2024-01-01 12:00:00", "2024-03-01 00:00:00", "rio"),
        ("2024-03-01 00:00:00", "None", "são x")]
    assert customer_address_history(orders.limit(0)).count() == 0


def test_backlog_counts_open_orders_at_the_end_of_each_day(spark):
    times = ("purchase", "approved", "delivered_carrier", "delivered_customer", "estimated_delivery")
    rows = [("shipped", "2024-01-01 08:00:00", "2024-01-02 00:00:00", "2024-01-03 09:00:00", "2024-01-05 00:00:00", "2024-01-04 00:00:00"),
            ("created", "2024-01-05 10:00:00", None, None, None, None),
            ("delivered", "2024-01-01 08:00:00", None, None, None, None), ("canceled", "2024-01-01 08:00:00", None, None, None, None),
            (None, "2024-01-03 08:00:00", None, None, "2024-01-02 08:00:00", None)]
    orders = spark.createDataFrame(rows, "order_status string, " + ", ".join(f"{t} string" for t in times)).select(
        "order_status", *[F.expr(f"CAST({t} AS timestamp_ntz)").alias(f"order_{t}_ts") for t in times])
    found = [tuple(r) for r in daily_order_backlog(orders).orderBy("day").collect()]
    assert found == [(date(2024, 1, 1), 1, 0, 0, 0), (date(2024, 1, 2), 0, 1, 0, 0), (date(2024, 1, 3), 0, 0, 1, 0),
                     (date(2024, 1, 4), 0, 0, 1, 1), (date(2024, 1, 5), 1, 0, 0, 0)]
    assert daily_order_backlog(orders.limit(0)).count() == 0
