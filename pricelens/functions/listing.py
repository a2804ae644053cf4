"""Column expressions that clean one listing value.

Each function maps raw scraped text to its cleaned form and runs inside
whole-stage code generation (no Python per row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import WS, col, is_blank, strip, strip_chars

# A plain decimal number: optional sign, digits, optional fraction.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# An unsigned decimal number, as left after non-digits are removed from a price.
_UNSIGNED_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_capacity(c: Column | str) -> Column:
    """RAM or storage text to a number of gigabytes.

    Deletes every ``Up to`` and every ``GB`` with at most one white-space
    character before it (case-sensitive), strips, and reads the rest as a
    plain decimal number. Anything else (``1 TB``, ``512 MB``, ``8gb``) is null.
    """
    rest = strip(F.regexp_replace(col(c), f"Up to|{WS}?GB", ""))
    return F.nullif(F.regexp_extract(rest, _DECIMAL, 0), F.lit("")).try_cast("double")


def format_capacity(c: Column | str) -> Column:
    """Whole gigabytes (truncated toward zero) followed by `` GB``; null stays null."""
    whole = col(c).try_cast("bigint")
    return F.when(whole.isNotNull(), F.concat(whole.cast("string"), F.lit(" GB")))


def detect_currency(price: Column | str, rates: Sequence[tuple[str, float]]) -> Column:
    """Struct ``(marker, usd_rate)`` of the first marker found in the price text.

    Markers are tried in the given order as case-sensitive substrings; with
    none found the marker is null and the rate 1.0. A null or blank price gives
    nulls for both.
    """
    price = col(price)
    marker = F.lit(None).cast("string")
    rate = F.lit(1.0)
    for m, r in reversed(list(rates)):
        found = price.contains(m)
        marker = F.when(found, F.lit(m)).otherwise(marker)
        rate = F.when(found, F.lit(float(r))).otherwise(rate)
    readable = price.isNotNull() & ~is_blank(price)
    return F.struct(F.when(readable, marker).alias("marker"),
                    F.when(readable, rate).alias("usd_rate"))


def usd_rate(price: Column | str, rates: Sequence[tuple[str, float]]) -> Column:
    return detect_currency(price, rates)["usd_rate"]


def round_cents(x: Column) -> Column:
    """Round a double to two decimals like Python's ``round(x, 2)``.

    The two-decimal number nearest the exact binary value, exact ties to even.
    Spark's ``round``/``bround`` go through a decimal conversion and differ on
    some values; ``format_number`` with a pattern formats the exact value.
    """
    return F.when(x.isNotNull(), F.call_function("format_number", x, F.lit("0.00"))
                  .try_cast("double"))


def price_to_usd(price: Column | str, rates: Sequence[tuple[str, float]]) -> Column:
    """Raw price text to US dollars rounded to cents, null when unreadable.

    Keeps only digits, ``.`` and ``,``, deletes the commas, reads the rest as a
    decimal number, multiplies by the detected rate and rounds to cents.
    ``EUR 199,99`` thus reads as 19999 euros, as the raw files always did.
    """
    price = col(price)
    digits = F.regexp_replace(F.regexp_replace(price, r"[^0-9.,]", ""), ",", "")
    value = F.nullif(F.regexp_extract(digits, _UNSIGNED_DECIMAL, 0), F.lit("")).try_cast("double")
    converted = value * usd_rate(price, rates)
    return F.when(price.isNotNull() & ~is_blank(price), round_cents(converted))


def clean_model(brand: Column | str, model: Column | str) -> Column:
    """Shorten model text: cut at the first comma, drop a fixed phrase, drop the brand.

    With a null brand or model the model is returned unchanged. The brand is
    removed when the lower-cased model starts with the stripped, lower-cased
    brand, without needing a word boundary (brand ``Ax`` turns ``Axis 7`` into
    ``is 7``).
    """
    brand, model = col(brand), col(model)
    cut = strip(F.replace(F.substring_index(model, ",", 1), F.lit("(2024) with Touch screen"),
                          F.lit("")))
    b = F.lower(strip(brand))

    def drop_brand(pair: Column) -> Column:
        text, prefix = pair["text"], pair["prefix"]
        return F.when(F.startswith(F.lower(text), prefix),
                      strip(text.substr(F.length(prefix) + 1, F.lit(2147483647)))) \
            .otherwise(text)

    cleaned = let(F.struct(cut.alias("text"), b.alias("prefix")), drop_brand)
    return F.when(brand.isNull() | model.isNull(), model).otherwise(cleaned)


_ASIDE_WORDS = r"(?iU)\b(up to|GHz|Turbo Frequency|Base Frequency|Cache|Threads|Cores|TOPs|AI)\b"
_PROCESSOR_WORDS = r"(?iU)\b(Processor|Mobile Processor|CPU)\b"


def clean_processor(c: Column | str) -> Column:
    """Normalise processor text; null stays null.

    In order: delete each shortest ``(...)`` group; delete the marketing words
    ``up to, GHz, Turbo Frequency, Base Frequency, Cache, Threads, Cores, TOPs,
    AI`` (whole words, any case); trim dots, delete colons, trim double quotes,
    strip; of the comma-separated parts keep the first if it stands alone or is
    strictly longer than the second, else the second; delete the words
    ``Processor, Mobile Processor, CPU``; collapse white space; delete a leading
    ``digits, any character, digits`` run such as a clock speed.
    """
    p = col(c)
    s = F.regexp_replace(p, r"\([^\n]*?\)", "")
    s = F.regexp_replace(s, _ASIDE_WORDS, "")
    s = strip(strip_chars(F.replace(strip_chars(s, "."), F.lit(":"), F.lit("")), '"'))
    s = let(F.split(s, ",", -1), _longer_of_first_two)
    s = F.regexp_replace(s, _PROCESSOR_WORDS, "")
    s = strip(F.regexp_replace(s, f"{WS}+", " "))
    s = strip(F.regexp_replace(s, r"(?U)^\d+[^\n]\d+", " "))
    return F.when(p.isNotNull(), s)


def let(value: Column, body) -> Column:
    """Evaluate ``body`` on ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _longer_of_first_two(parts: Column) -> Column:
    first, second = F.get(parts, 0), F.get(parts, 1)
    return F.when((F.size(parts) == 1) | (F.length(first) > F.length(second)), first) \
        .otherwise(second)


def lowercase(c: Column | str) -> Column:
    """Full Unicode lower-casing; nulls stay null."""
    return F.lower(col(c))
