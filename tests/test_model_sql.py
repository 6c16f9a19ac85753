"""Delay-model data jobs equal their DuckDB SQL, on regular and on odd data."""

from __future__ import annotations

import pytest

from agora.model import model_sql as sql
from agora.plans import model as m

CASES = [
    ("item_features", m.item_features, sql.ITEM_FEATURES),
    ("order_features", m.order_features, sql.ORDER_FEATURES),
    ("training_set", m.training_set, sql.TRAINING_SET),
    ("temporal_split", m.temporal_split, sql.TEMPORAL_SPLIT),
    ("split_profile", m.split_profile, sql.SPLIT_PROFILE),
    ("impute_median", m.impute_median, sql.IMPUTE_MEDIAN),
    ("impute_most_frequent", m.impute_most_frequent, sql.IMPUTE_MOST_FREQUENT),
    ("one_hot_encode", m.one_hot_encode, sql.ONE_HOT_ENCODE),
    ("class_weights", m.class_weights, sql.CLASS_WEIGHTS),
    ("feature_drift", m.feature_drift, sql.FEATURE_DRIFT),
]


@pytest.mark.parametrize("name,job,expected_sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf001, name, job, expected_sql):
    from tests.compare import assert_same

    assert_same(job(spark, sf001), expected_sql, sf001)


@pytest.mark.parametrize("name,job,expected_sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd, name, job, expected_sql):
    from tests.compare import assert_same

    assert_same(job(spark, odd), expected_sql, odd)
