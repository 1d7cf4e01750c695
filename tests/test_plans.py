"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelkit.operators import observations, reports
from panelkit.plans import queries
from panelkit.sources.catalog import latest_version
from panelkit.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_checks_read_no_deliveries(spark, sf0001):
    for query in (queries.describe_indicators, queries.undocumented_columns, queries.codebook_order_mismatches):
        assert not any("emission_reports" in name for name in query(spark, sf0001).inputFiles())


def test_winning_delivery_is_aggregated_before_the_shuffle(spark, sf001):
    accepted = read_table(spark, sf001, "emission_reports").withColumnRenamed("location", "country")
    plan = _plan(observations.latest_observations(accepted))
    assert "partial_max(struct(release" in plan


def test_top_k_and_latest_pick_limit_before_the_shuffle(spark, sf001):
    catalog = read_table(spark, sf001, "dataset_catalog")
    assert "row_number(), 1, Partial" in _plan(latest_version(catalog))
    rows = read_table(spark, sf001, "denominators").select(
        F.col("location").alias("country"), "year", F.col("gdp").alias("co2"))
    plan = _plan(reports.top_by_year(rows, "co2", 10))
    assert "row_number(), 10, Partial" in plan
