"""Laws that cleaned values obey, on every distinct raw value of the listings."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from pricelens.functions import listing
from tests.conftest import data_root


def cleaned(spark, columns: str, expression) -> list[tuple]:
    path = os.path.join(data_root(), "sf0.01", "raw_listings.parquet")
    rows = duckdb.sql(f"SELECT DISTINCT {columns} FROM '{path}'").fetchall()
    schema = ", ".join(f"{c.strip()} string" for c in columns.split(","))
    df = spark.createDataFrame(rows, schema).withColumn("out", expression)
    return [tuple(r) for r in df.collect()]


def test_prices_need_a_digit_and_never_fall_below_zero(spark):
    rates = [("EUR", 1.04), ("₹", 0.01)]
    for raw, price in cleaned(spark, "price", listing.price_to_usd(F.col("price"), rates)):
        assert price is None or (price >= 0 and any(c.isdigit() for c in raw))


def test_capacities_are_numbers_that_stand_in_the_text(spark):
    for raw, size in cleaned(spark, "ram", listing.parse_capacity(F.col("ram"))):
        assert size is None or f"{size:g}" in raw


def test_models_lose_text_only(spark):
    for _, raw, model in cleaned(spark, "brand, model", listing.clean_model("brand", "model")):
        assert (model is None) == (raw is None)
        assert model is None or len(model) <= len(raw)


def test_processors_have_single_spaces_and_no_asides(spark):
    for _, text in cleaned(spark, "processor", listing.clean_processor(F.col("processor"))):
        assert text is None or (text == text.strip() and "  " not in text and "(12th Gen)" not in text)
