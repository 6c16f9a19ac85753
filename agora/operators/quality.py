"""Data-quality controls: key uniqueness of each grain and KPI reconciliation.

Every check is an aggregate; all checks of a run are combined into one
result with ``unionByName`` so a failing check never hides the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions import trim_spaces


def grain_check(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """(table_name, total, unique_keys, passed) for one table and key.

    Distinct keys are counted among rows whose key parts are all non-NULL,
    so a NULL key part or a repeated row makes the check fail.
    """
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    key = F.struct(*keys)
    stats = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct(F.when(complete, key)).alias("unique_keys"),
    )
    return stats.select(
        F.lit(table_name).alias("table_name"), "total", "unique_keys",
        ((F.col("total") > 0) & (F.col("unique_keys") == F.col("total"))).alias("passed"),
    )


def grain_checks(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Grain checks of several (name, table, keys), one row each."""
    return reduce(DataFrame.unionByName, [grain_check(df, keys, name) for name, df, keys in tables])


def kpi_reconciliation(fact: DataFrame, kpis: DataFrame) -> DataFrame:
    """Four checks: order total reconciles, GMV positive, delay rate and review in range."""
    # Both sides are single-row aggregates; stacking them and taking the
    # maximum of each column lines them up without a join.
    kpi_cols = ["total_orders", "total_gmv", "delayed_delivery_pct", "avg_review_score"]
    stacked = kpis.select(*kpi_cols, F.lit(None).cast("long").alias("fact_rows")).unionByName(
        fact.agg(F.count(F.lit(1)).alias("fact_rows")), allowMissingColumns=True)
    joined = stacked.agg(*[F.max(c).alias(c) for c in kpi_cols + ["fact_rows"]])
    def check(name, observed, passed):
        return F.struct(F.lit(name).alias("check"), observed.cast("double").alias("observed"),
                        passed.alias("passed"))

    checks = F.array(
        check("orders_reconcile", F.col("total_orders"), F.col("total_orders") == F.col("fact_rows")),
        check("gmv_positive", F.col("total_gmv"), F.col("total_gmv") > 0),
        check("delay_pct_in_range", F.col("delayed_delivery_pct"),
              F.col("delayed_delivery_pct").between(0, 100)),
        check("review_in_range", F.col("avg_review_score"), F.col("avg_review_score").between(0, 5)),
    )
    return joined.select(F.inline(checks)).select(
        "check", "observed", F.coalesce("passed", F.lit(False)).alias("passed"))


def relationship_check(child: DataFrame, parent: DataFrame, column: str, names: tuple[str, str]) -> DataFrame:
    """One row on the reference from ``child.column`` to the parent column of the same name.

    ``names`` are the child's and the parent's. The child is counted per value
    first, so a value that very many rows share meets its parent once. A NULL
    refers to nothing and is no orphan.
    """
    values = child.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    known = parent.select(column).distinct().withColumn("known", F.lit(True))
    orphan = F.col("known").isNull() & F.col(column).isNotNull()
    counted = values.join(known, column, "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"))
    return counted.select(F.lit(names[0]).alias("child_table"), F.lit(column).alias("column_name"),
                          F.lit(names[1]).alias("parent_table"), "child_rows", "orphan_rows", "orphan_values",
                          (F.col("orphan_rows") == 0).alias("passed"))


def column_profile(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """One row on a column: NULLs (NaN included), blanks, distinct values, number range, text lengths.

    The rows are counted per value, and all figures come from those counts: the
    scan reads this column alone and no row is copied for the distinct count.
    """
    is_text = df.schema[column].dataType.typeName() == "string"
    raw = F.col(f"`{column}`")
    value = raw if is_text else F.when(~F.isnan(raw.cast("double")), raw)
    rows = F.col("n")
    number = F.lit(None).cast("double") if is_text else F.col("value").cast("double")
    length = F.length("value").cast("long") if is_text else F.lit(None).cast("long")
    blank = (trim_spaces("value") == "") if is_text else F.lit(False)

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0).cast("long"))

    return df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
        total(rows).alias("row_count"), total(F.when(F.col("value").isNull(), rows)).alias("nulls"),
        total(F.when(blank, rows)).alias("blanks"), F.count("value").alias("distinct_values"),
        F.min(number).alias("min_number"), F.max(number).alias("max_number"),
        F.min(length).alias("min_length"), F.max(length).alias("max_length"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "*")


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """The profile of every column of the named tables."""
    return reduce(DataFrame.unionByName,
                  [column_profile(df, column, name) for name, df in tables.items() for column in df.columns])


def grain_results(grains: DataFrame) -> DataFrame:
    """Grain checks as (check, observed, passed): observed = total − distinct complete keys."""
    return grains.select(
        F.concat(F.lit("grain_"), F.col("table_name")).alias("check"),
        (F.col("total") - F.col("unique_keys")).cast("double").alias("observed"),
        ((F.col("total") > 0) & (F.col("total") == F.col("unique_keys"))).alias("passed"),
    )
