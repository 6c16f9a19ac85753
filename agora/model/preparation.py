"""Preparing labelled rows: temporal split, fill values, category slots, class weights.

Everything that is learned (fill values, categories, weights) is learned on
the train split only and applied unchanged to validation, test and scoring.
Only those small learned values reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.ordering import global_positions
from agora.model.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

SPLITS = ("train", "validation", "test")


def temporal_split(labelled: DataFrame, cuts: tuple[float, float] = (0.70, 0.85)) -> DataFrame:
    """Add ``split`` by row position in (order_purchase_ts, order_id) order.

    With n rows, a = floor(n × 0.70) and b = floor(n × 0.85) in double
    arithmetic; rows 1..a are train, a+1..b validation, the rest test. No test
    order is earlier than a train order. Both columns must be known and
    ``order_id`` unique.

    Only the two keys that end a split are looked up: rows are counted by hour,
    and just the hours that hold such a key are put in order. The rows
    themselves are neither sorted nor moved, and the split prunes columns.
    """
    time, order = F.col("order_purchase_ts"), F.col("order_id")
    keys = labelled.select(time, order)
    hour = F.date_diff(F.to_date(time), F.lit("1970-01-01").cast("date")) * 24 + F.hour(time)
    by_hour = sorted(tuple(r) for r in keys.groupBy(hour.alias("hour")).agg(F.count(F.lit(1))).collect())
    n = sum(rows for _, rows in by_hour)
    ends = [int(n * cut) for cut in cuts]

    hours, places, passed, numbered = [], {}, 0, 0  # places: position among the rows of ``hours``
    for at, rows in by_hour:
        inside = [end for end in ends if passed < end <= passed + rows]
        if inside:
            hours.append(at)
            places |= {end: numbered + end - passed for end in inside}
            numbered += rows
        passed += rows
    last = {}
    if places:
        positions, _ = global_positions(keys.where(hour.isin(hours)), [time, order], "position")
        last = {r["position"]: r for r in positions.where(F.col("position").isin(list(places.values())))
                .select("position", time.cast("string").alias("time"), order).collect()}

    def until(end: int) -> Column:
        if not end:
            return F.lit(False)
        key = last[places[end]]
        moment = F.lit(key["time"]).cast(labelled.schema["order_purchase_ts"].dataType)
        return (time < moment) | ((time == moment) & (order <= F.lit(key["order_id"])))

    return labelled.withColumn("split", F.when(until(ends[0]), "train").when(until(ends[1]), "validation")
                               .otherwise("test"))


def split_profile(split_rows: DataFrame) -> DataFrame:
    """Row count and mean target of each split that has rows."""
    return split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("target").alias("delay_rate"))


def _missing(c: str):
    col = F.col(c).cast("double")
    return col.isNull() | F.isnan(col)


def _known_value(c: str) -> Column:
    """The column as a double, NULL where it is missing."""
    return F.when(~_missing(c), F.col(c).cast("double"))


def exact_medians(train: DataFrame, cols=NUMERIC_FEATURES, accuracy: int = 10000) -> dict:
    """Exact median of each column over non-NULL, non-NaN values (even counts average the middle two).

    A quantile sketch proposes the middle value and one value on either side of
    it; counting the values around them tells whether the middle was met. If
    not, the search goes on between the two neighbours, which hold a few
    ``accuracy``-ths of the rows. All columns share each pass, and only one row
    of counts comes back from it, however many distinct values there are.
    """
    values = {c: _known_value(c) for c in cols}
    counts = train.agg(*[F.count(values[c]).alias(c) for c in cols]).first()
    medians: dict = {c: None for c in cols}
    # The open range that holds the middle, the values up to its low end and those below its high end.
    ranges = {c: (float("-inf"), float("inf"), 0, counts[c]) for c in cols if counts[c]}
    first = True
    while ranges:
        sketches = []
        for c, (low, high, upto_low, below_high) in ranges.items():
            size = below_high - upto_low
            middle = ((counts[c] + 1) // 2 - upto_low - 0.5) / size
            near = [max(0.0, middle - 2 / accuracy), middle, min(1.0, middle + 2 / accuracy)]
            inside = values[c] if first else F.when((values[c] > low) & (values[c] < high), values[c])
            sketches.append(F.percentile_approx(inside, near, accuracy).alias(c))
        proposed = train.agg(*sketches).first()
        around = train.agg(*[
            F.struct(F.count_if(v <= left).alias("upto_left"), F.count_if(v < right).alias("below_right"),
                     F.count_if(v < middle).alias("below"), F.count_if(v <= middle).alias("upto"),
                     F.min(F.when(v > middle, v)).alias("next")).alias(c)
            for c, v in values.items() if c in ranges for left, middle, right in [proposed[c]]]).first()
        for c, (low, high, upto_low, below_high) in list(ranges.items()):
            (left, middle, right), seen, rank = proposed[c], around[c], (counts[c] + 1) // 2
            if seen["below"] < rank <= seen["upto"]:
                pair_ends_here = counts[c] % 2 == 1 or rank < seen["upto"]
                medians[c] = middle if pair_ends_here else (middle + seen["next"]) / 2.0
                del ranges[c]
                continue
            if seen["upto"] < rank:
                low, upto_low = middle, seen["upto"]
            else:
                high, below_high = middle, seen["below"]
            if left > low and seen["upto_left"] < rank:
                low, upto_low = left, seen["upto_left"]
            if right < high and seen["below_right"] >= rank:
                high, below_high = right, seen["below_right"]
            ranges[c] = low, high, upto_low, below_high
        first = False
    return medians


def approx_medians(train: DataFrame, cols=NUMERIC_FEATURES, accuracy: int = 100000) -> dict:
    """Approximate medians: rank error at most n / accuracy, one pass."""
    return train.agg(*[F.percentile_approx(_known_value(c), 0.5, accuracy).alias(c) for c in cols]).first().asDict()


def fill_report(split_rows: DataFrame, fills: dict, cols) -> DataFrame:
    """(feature, fill_value, filled_rows): filled_rows counts NULL or NaN over all splits."""
    spark = split_rows.sparkSession
    counts = split_rows.agg(*[F.count_if(_missing(c)).alias(c) for c in cols]).first()
    return spark.createDataFrame([(c, fills.get(c), counts[c]) for c in cols],
                                 "feature string, fill_value double, filled_rows long")


def most_frequent(train: DataFrame, cols=CATEGORICAL_FEATURES) -> dict:
    """Most frequent non-NULL value of each column over train; the smallest on ties."""
    row = train.agg(*[F.mode(c, True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def most_frequent_report(split_rows: DataFrame, fills: dict, cols=CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, fill_value, filled_rows) for the categorical features."""
    spark = split_rows.sparkSession
    counts = split_rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return spark.createDataFrame([(c, fills.get(c), counts[c]) for c in cols],
                                 "feature string, fill_value string, filled_rows long")


def fill_columns(df: DataFrame, numeric_fills: dict, categorical_fills: dict) -> DataFrame:
    """Apply learned fill values: numerics become doubles with NULL/NaN replaced."""
    out = df
    for c, v in numeric_fills.items():
        value = F.lit(v).cast("double")
        out = out.withColumn(c, F.when(_missing(c), value).otherwise(F.col(c).cast("double")))
    for c, v in categorical_fills.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def category_slots(train_filled: DataFrame, cols=CATEGORICAL_FEATURES,
                   first_slot: int = len(NUMERIC_FEATURES)) -> DataFrame:
    """(feature, category, index): one vector slot per distinct filled train value.

    Categories of each feature are sorted in code-point order and follow the
    numeric slots, feature after feature. The table has one row per category,
    so it is bounded by the vocabularies, not by the rows.
    """
    from pyspark.sql import Window

    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("category")) for c in cols])
    distinct = train_filled.select(F.inline(pairs)).where(F.col("category").isNotNull()).distinct()
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    ranked = distinct.withColumn("_f", order[F.col("feature")])
    window = Window.orderBy("_f", "category")
    return ranked.select("feature", "category",
                         (F.lit(first_slot) + F.row_number().over(window) - 1).cast("int").alias("index"))


def one_hot_positions(split_rows_filled: DataFrame, slots: DataFrame,
                      cols=CATEGORICAL_FEATURES) -> DataFrame:
    """(order_id, feature, category, index) for each row's categorical values seen in train."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("category")) for c in cols])
    values = split_rows_filled.select("order_id", F.inline(pairs))
    return values.join(slots, ["feature", "category"], "inner").select(
        "order_id", "feature", "category", "index")


def class_weights(train: DataFrame) -> DataFrame:
    """negatives, positives and positive_weight = negatives / positives over train.

    Fails (inside Spark, when evaluated) if train has no late order.
    """
    counts = train.agg(F.count_if(F.col("target") == 0).alias("negatives"),
                       F.count_if(F.col("target") == 1).alias("positives"))
    weight = F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).otherwise(
        F.raise_error(F.lit("class_weights: the train split has no late order")).cast("double"))
    return counts.select("negatives", "positives", weight.alias("positive_weight"))
