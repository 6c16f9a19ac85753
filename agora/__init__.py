"""agora: marketplace analytics on Spark.

Raw marketplace exports (orders, customers, items, payments, reviews, products,
sellers, geolocation, marketing leads and deals) are cleaned into typed tables,
modelled into order and item facts, aggregated into shared metrics, ranked for
dashboards and a chat tool, checked for data quality, and used to train and
apply a late-delivery classifier. Every step is a DataFrame transformation, so
the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
