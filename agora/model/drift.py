"""How far the distribution of each model feature has moved between two splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ordering import running_totals


def _value_counts(rows: DataFrame, features: tuple[str, ...], as_type: str) -> DataFrame:
    """Train and test rows of every (feature, value); ``value`` NULL stands for missing."""
    def value(name):
        plain = F.col(name).cast(as_type)
        # Adding zero turns -0.0 into 0.0; NaN is a missing number.
        return F.when(~F.isnan(plain), F.round(plain, 6) + F.lit(0.0)) if as_type == "double" else plain

    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), value(name).alias("value")) for name in features]))
    return rows.select("split", pairs.alias("key")).groupBy("key").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test"))


def feature_drift(rows: DataFrame, numeric: tuple[str, ...], categorical: tuple[str, ...]) -> DataFrame:
    """One row per feature: shares of missing values in train and test, and the drift from 0 to 1.

    Drift of a number is the greatest gap between the two cumulative
    distributions, over every value; drift of a category is half the sum of the
    gaps between its shares. It is NULL if a split has no values. The rows are
    counted per distinct value first, and running totals over all features at
    once replace a sort of each feature.
    """
    rows = rows.where(F.col("split").isin("train", "test"))
    sides = ("train", "test")
    numbers, categories = _value_counts(rows, numeric, "double"), _value_counts(rows, categorical, "string")

    def sizes(counts):
        present = F.col("key.value").isNotNull()
        return counts.groupBy("key.feature").agg(
            *[F.sum(F.when(present, F.col(s)).otherwise(0)).alias(f"{s}_values") for s in sides],
            *[F.sum(s).alias(f"{s}_rows") for s in sides])

    def share(count, side):
        return F.try_divide(count.cast("double"), F.col(f"{side}_values").cast("double"))

    # One row per feature, so the driver may hold them and Spark may broadcast them.
    totals = {r["feature"]: r for r in sizes(numbers).collect()}
    offsets, so_far = [], {s: 0 for s in sides}
    for name in sorted(totals):
        offsets.append((name, *[so_far[s] for s in sides], *[totals[name][f"{s}_values"] for s in sides]))
        so_far = {s: so_far[s] + totals[name][f"{s}_values"] for s in sides}
    before = rows.sparkSession.createDataFrame(
        offsets, "feature string, train_before long, test_before long, train_values long, test_values long")
    ranked, _ = running_totals(numbers.where("key.value IS NOT NULL"), "key", list(sides))
    gap = F.abs(share(F.col("cum_train") - F.col("train_before"), "train") - share(F.col("cum_test") - F.col("test_before"), "test"))
    moved_numbers = ranked.select("key.feature", "cum_train", "cum_test").join(F.broadcast(before), "feature") \
        .groupBy("feature").agg(F.max(gap).alias("drift"))

    category_sizes = sizes(categories)
    difference = F.abs(share(F.col("train"), "train") - share(F.col("test"), "test"))
    moved_categories = categories.where("key.value IS NOT NULL").select("key.feature", *sides) \
        .join(category_sizes, "feature").groupBy("feature").agg((F.sum(difference) / 2).alias("drift"))

    missing = [F.try_divide((F.col(f"{s}_rows") - F.col(f"{s}_values")).cast("double"), F.col(f"{s}_rows").cast("double"))
               .alias(f"{s}_missing") for s in sides]
    return sizes(numbers).unionByName(category_sizes).select("feature", *missing) \
        .join(moved_numbers.unionByName(moved_categories), "feature", "left")
