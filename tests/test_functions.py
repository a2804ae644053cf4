"""Golden cases for the single-value expressions (prices, capacities, text)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelens.functions import cards, listing
from pricelens.functions.text import null_token_to_null, strip

RATES = [("EUR", 1.04), ("GBP", 1.24), ("AU", 0.63), ("C", 0.74), ("₹", 0.01)]


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


PRICES = [
    ("US $1,299.99", 1299.99), ("EUR 100.00", 104.0), ("GBP 250.00", 310.0),
    ("AU $200.00", 126.0), ("C $100.00", 74.0), ("₹1,29,999", 1299.99), ("£100.00", 100.0),
    ("CHF 100.00", 74.0), ("EUR 199,99", 20798.96), ("EUR 1.234,56", 1.28),
    ("$10.00 to $20.00", None), ("$10 to $20", 1020.0), ("Rs. 999", 1.0), ("$2.675", 2.67),
    ("Free", None), (None, None), ("   ", None), ("₹ 19,999.00", 199.99),
]


def test_price_to_usd(spark):
    got = one_column(spark, [p for p, _ in PRICES], lambda c: listing.price_to_usd(c, RATES))
    assert got == [want for _, want in PRICES]


def test_detect_currency(spark):
    values = ["EUR 5", "GBP 5", "AU $5", "C $5", "CHF 5", "₹5", "US $5", "£5", "$5", "Rs. 5",
              None, " "]
    got = one_column(spark, values, lambda c: listing.detect_currency(c, RATES))
    assert [tuple(r) for r in got] == [
        ("EUR", 1.04), ("GBP", 1.24), ("AU", 0.63), ("C", 0.74), ("C", 0.74), ("₹", 0.01),
        (None, 1.0), (None, 1.0), (None, 1.0), (None, 1.0), (None, None), (None, None)]


def test_price_rounding_matches_python_round(spark):
    import random

    rng = random.Random(7)
    xs = [rng.uniform(0, 5000) * r for r in (0.63, 0.74, 0.01, 1.04) for _ in range(3000)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(listing.round_cents(F.col("x"))).collect()]
    assert got == [round(x, 2) for x in xs]


@pytest.mark.parametrize("text,want", [
    ("8 GB", 8.0), ("8GB", 8.0), ("8 GB", 8.0), (" 8 GB ", 8.0), ("Up to 16 GB", 16.0),
    ("1.5 GB", 1.5), ("128", 128.0), ("1 TB", None), ("512 MB", None), ("8gb", None),
    ("8 gb", None), ("256 GB SSD", None), ("8192 MB", None), ("8d", None), ("", None),
    (None, None), ("8 Go", None), ("-3 GB", -3.0)])
def test_parse_capacity(spark, text, want):
    assert one_column(spark, [text], listing.parse_capacity) == [want]


def test_format_capacity(spark):
    df = spark.createDataFrame([(1.9,), (8.0,), (1.5,), (2048.0,), (None,)], "x double")
    got = [r[0] for r in df.select(listing.format_capacity("x")).collect()]
    assert got == ["1 GB", "8 GB", "1 GB", "2048 GB", None]


@pytest.mark.parametrize("brand,model,want", [
    ("Korvan", "Korvan Pulse 12, 8GB RAM, 128GB", "Pulse 12"),
    ("Halden", "Orbit 5 (2024) with Touch screen", "Orbit 5"),
    ("Ax", "Axis 7", "is 7"),
    ("Lumo", "LUMO", ""),
    (None, "Pulse 12, Blue", "Pulse 12, Blue"),
    ("Lumo", None, None),
    (" Velta ", "velta Rift 3", "Rift 3"),
])
def test_clean_model(spark, brand, model, want):
    df = spark.createDataFrame([(brand, model)], "b string, m string")
    assert df.select(listing.clean_model("b", "m")).first()[0] == want


@pytest.mark.parametrize("text,want", [
    ("Arden Core a5 Processor (12th Gen)", "Arden Core a5"),
    ("2.4 GHz Octa Core", "Octa Core"),
    ("Octa Core, Kestrel K7 Gen 2", "Kestrel K7 Gen 2"),
    ("AMD Ryzen AI 9 Mobile Processor", "AMD Ryzen 9"),
    ("Processor: Vireo V2.", "Vireo V2"),
    ("2.4GHz Quad", "GHz Quad"),
    ("abcd,wxyz,a much longer third part", "wxyz"),
    ("8350 Snapdragon", "Snapdragon"),
    ("12th Gen Intel", "12th Gen Intel"),
    ("Processor", ""),
    ("Up to 2.4 GHz Arden Core a1", "Arden Core a1"),
    ("Rylex R1, 3 Cores, 2 MB Cache", "Rylex R1"),
    (None, None),
])
def test_clean_processor(spark, text, want):
    assert one_column(spark, [text], listing.clean_processor) == [want]


def test_null_tokens_are_exact(spark):
    values = ["N/A", " N/A", "n/a ", "nan", "None", "", "NULL", "x", None, "#N/A N/A"]
    got = one_column(spark, values, null_token_to_null)
    assert got == [None, " N/A", "n/a ", None, None, None, None, "x", None, None]


def test_strip_removes_unicode_space(spark):
    assert one_column(spark, ["　a b \t", "\x1cx\x1f"], strip) == ["a b", "x"]


@pytest.mark.parametrize("title,brand,model", [
    ("Korvan Pulse 12 (Black, 128 GB)", "Korvan", "Pulse 12"),
    ("Korvan Pulse 12 Pro 5G", "Korvan", "Pulse 12"),
    ("Korvan Pulse 12", "Korvan", "Pulse"),
    ("Blue Fern Nova 3 (Lilac)", "Blue", "Fern Nova"),
    ("Acme (2024) Tab 9 Wi-Fi", "Acme (2024)", "Tab 9"),
    ("Korvan Pulse", None, None),
    (None, None, None),
])
def test_split_title(spark, title, brand, model):
    df = spark.createDataFrame([(title,)], "t string")
    row = df.select(cards.title_brand("t"), cards.title_model("t")).first()
    assert tuple(row) == (brand, model)


def _specs(spark, reader, bullets):
    df = spark.createDataFrame([(bullets,)], "b array<string>")
    return tuple(df.select(reader("b")).first()[0])


def test_smartphone_specs(spark):
    assert _specs(spark, cards.smartphone_specs,
                  ["8 GB RAM | 128 GB ROM | Expandable Upto 1 TB", "Kestrel K7 Processor"]) == \
        ("8 GB", "128 GB", "Kestrel K7")
    assert _specs(spark, cards.smartphone_specs, ["12 GB RAM | 1 TB ROM"]) == (None, None, None)
    assert _specs(spark, cards.smartphone_specs, []) == (None, None, None)


def test_laptop_specs(spark):
    assert _specs(spark, cards.laptop_specs,
                  ["Arden Core a5 Processor", "16 GB DDR4 RAM", "OS", "1 TB SSD"]) == \
        ("16 GB", None, "Arden Core a5 Processor")
    assert _specs(spark, cards.laptop_specs, ["Only one"]) == (None, None, "Only one")


def test_tablet_specs(spark):
    assert _specs(spark, cards.tablet_specs, ["4 GB RAM | 1 TB ROM", "Processor: Vireo V9"]) == \
        ("4 GB", "1 TB", "Vireo V9")
    assert _specs(spark, cards.tablet_specs, ["64 GB ROM", "Vireo V9 Processor"]) == \
        (None, "64 GB", "Vireo V9 Processor")


def test_card_error(spark):
    rows = [("laptops", "T", ["a", "b", "c"]), ("laptops", "T", ["a", "b", "c", "d"]),
            ("smartphones", None, ["a"]), ("tablets", "T", []), ("tablets", "T", ["a"])]
    df = spark.createDataFrame(rows, "c string, t string, b array<string>")
    got = [r[0] for r in df.select(cards.card_error("c", "t", "b")).collect()]
    assert got == [True, False, True, True, False]
