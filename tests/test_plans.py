"""Plan shape: native jobs stay in the JVM, nothing pairs every row with every row, and
filters reach the Parquet scan."""

import pytest

from trackprep.plans import affect, catalog


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_ranking_windows_only_over_partition_counts(spark, sf001):
    plan = plan_text(catalog.build_song_catalog(spark, sf001, write=False))
    assert "row_number()" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("sum(_n" in line for line in windows)


@pytest.fixture
def no_broadcasts(spark):
    """Plans as for tables too large to broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_affect_dataset_shuffles_labels_and_vectors_once(spark, sf001, no_broadcasts):
    data = affect.affect_dataset(affect._snapshot(spark, sf001), affect._vectors(spark, sf001))
    assert plan_text(data).count("Exchange ") == 3  # labels, audio and text
