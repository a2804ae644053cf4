"""Column expressions that read a product card: its title and its bullet list.

Patterns follow the card layouts of the retailer: they match at the start of
the text, use Unicode word and digit classes, and treat any Unicode white space
as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import WS, col, strip

# Card title: a brand (shortest prefix), then a model of one or two words.
TITLE_PATTERN = rf"(?U)^([^\n]*?){WS}+([\w\d]+{WS}*[\w\d]*){WS}"
# Smartphone bullet 1: "<n> GB RAM | <n> GB ROM".
PHONE_MEMORY_PATTERN = rf"(?U)^(\d+{WS}*GB)?{WS}*RAM{WS}*\|?{WS}*(\d+{WS}*GB)?{WS}*ROM"
# Laptop bullets 2 and 4: a leading "<n> GB".
LEADING_GB_PATTERN = rf"(?U)^(\d+{WS}*GB)?"


def _group(text: Column, pattern: str, group: int) -> Column:
    """A stripped regex group, null when the pattern does not match or the group is empty."""
    value = strip(F.regexp_extract(text, pattern, group))
    return F.when(text.rlike(pattern) & (value != ""), value)


def _group_or_empty(text: Column, pattern: str, group: int) -> Column:
    """A stripped regex group, null only when the pattern does not match."""
    return F.when(text.rlike(pattern), strip(F.regexp_extract(text, pattern, group)))


def title_brand(title: Column | str) -> Column:
    return _group_or_empty(col(title), TITLE_PATTERN, 1)


def title_model(title: Column | str) -> Column:
    return _group_or_empty(col(title), TITLE_PATTERN, 2)


def bullet(bullets: Column | str, n: int) -> Column:
    """The n-th bullet (from 1), null if absent."""
    return F.try_element_at(col(bullets), F.lit(n))


def last_containing(items: Column | str, word: str) -> Column:
    """The last item containing ``word`` (case-sensitive), null if none."""
    return F.try_element_at(F.filter(col(items), lambda b: b.contains(word)), F.lit(-1))


def _without(text: Column, word: str) -> Column:
    return strip(F.replace(text, F.lit(word), F.lit("")))


def smartphone_specs(bullets: Column | str) -> Column:
    """Struct ``(ram, storage, processor)`` of a smartphone card."""
    first = bullet(bullets, 1)
    proc = last_containing(bullets, "Processor")
    return F.struct(_group(first, PHONE_MEMORY_PATTERN, 1).alias("ram"),
                    _group(first, PHONE_MEMORY_PATTERN, 2).alias("storage"),
                    F.when(proc.isNotNull(), _without(proc, "Processor")).alias("processor"))


def laptop_specs(bullets: Column | str) -> Column:
    """Struct ``(ram, storage, processor)`` of a laptop card: bullets 2, 4 and 1."""
    return F.struct(_group(bullet(bullets, 2), LEADING_GB_PATTERN, 1).alias("ram"),
                    _group(bullet(bullets, 4), LEADING_GB_PATTERN, 1).alias("storage"),
                    strip(bullet(bullets, 1)).alias("processor"))


def tablet_specs(bullets: Column | str) -> Column:
    """Struct ``(ram, storage, processor)`` of any other card.

    Bullet 1 splits on ``|``: the last part naming RAM is the RAM, the last
    naming ROM but not RAM the storage. The processor is the last bullet
    naming ``Processor``, with ``Processor:`` removed.
    """
    parts = F.split(bullet(bullets, 1), r"\|", -1)
    ram = last_containing(parts, "RAM")
    rom = F.try_element_at(F.filter(parts, lambda p: p.contains("ROM") & ~p.contains("RAM")),
                           F.lit(-1))
    proc = last_containing(bullets, "Processor")
    return F.struct(F.when(ram.isNotNull(), _without(ram, "RAM")).alias("ram"),
                    F.when(rom.isNotNull(), _without(rom, "ROM")).alias("storage"),
                    F.when(proc.isNotNull(), _without(proc, "Processor:")).alias("processor"))


def card_specs(category: Column | str, bullets: Column | str) -> Column:
    """Pick the bullet reader by category: smartphones, laptops, anything else."""
    category = col(category)
    return (F.when(category == "smartphones", smartphone_specs(bullets))
            .when(category == "laptops", laptop_specs(bullets))
            .otherwise(tablet_specs(bullets)))


def card_error(category: Column | str, title: Column | str, bullets: Column | str) -> Column:
    """True when a card has no title or lacks a bullet its reader uses."""
    needed = F.when(col(category) == "laptops", F.lit(4)).otherwise(F.lit(1))
    return col(title).isNull() | (F.size(col(bullets)) < needed)
