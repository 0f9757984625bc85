"""What the jobs leave behind in stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelens.functions import distributions
from pricelens.operators.extract import _offer_text
from pricelens.plans import catalog
from pricelens.session import new_location
from pricelens.sources import sinks
from pricelens.streaming import refresh as streaming


def _history(spark, rows):
    """History rows made up for the test: (key, hour, price)."""
    return spark.createDataFrame(rows, "row_key string, hour int, price double").select(
        "row_key", F.lit("a.example").alias("source"), F.struct(F.col("price").alias("current_price")).alias("price_cf"),
        F.struct(F.make_timestamp(F.lit(2026), F.lit(1), F.lit(5), "hour", F.lit(0), F.lit(0)).alias("scraped_at")).alias("metadata_cf"))


def test_stream_batch_without_the_rows_before_it_fails(spark, sf0001):
    batch = spark.read.parquet(f"{sf0001}/price_observations.parquet").limit(1)
    with pytest.raises(RuntimeError, match="needs the rows of the one before"):
        streaming._process(new_location(spark, "state"))(batch, 3)


def test_csv_tells_empty_from_null_and_has_a_header_without_rows(spark):
    rows = spark.createDataFrame([("", 1.0), (None, None)], "name string, price double")
    assert set(map(tuple, sinks.export_csv(rows, new_location(spark, "csv")).collect())) == {("", 1.0), (None, None)}
    path = new_location(spark, "csv")
    assert sinks.export_csv(rows.limit(0), path).count() == 0
    assert [r.value.strip() for r in spark.read.text(path).collect()] == ['"name","price"']


@pytest.mark.parametrize("text", ['{"name":123}', "{'name':'x'}", '{"name":"x"} junk', '{"name":""}', '{"name":"x","offers":{"price":NaN}}', "[]", ""])
def test_offers_are_strict_json_with_a_name(text):
    assert _offer_text(text) is None
    assert _offer_text('{"name":"x"}') == '{"name":"x"}'


def test_distributions_at_known_points():
    assert distributions.t_ppf(0.975, 10) == pytest.approx(2.228138852, abs=1e-8)
    assert distributions.f_sf(4.0, 3, 20) == pytest.approx(0.0221, abs=2e-4)
    # Wide samples approach the limit law without a jump.
    assert distributions.studentized_range_ppf(0.95, 3, 5001) == pytest.approx(3.3151, abs=2e-3)
    assert distributions.studentized_range_ppf(0.95, 3, 4999) > distributions.studentized_range_ppf(0.95, 3, 1e6)
