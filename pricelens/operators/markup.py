"""``html_select``: named CSS selections over page HTML, one parse per page.

A *profile* lists what to take from one kind of page: :class:`Pick` entries
(text, an attribute, or whether something exists, from the first or every
match) and :class:`Cards` entries (repeated blocks such as product cards, with
picks evaluated inside each block). The operator parses each page once in an
Arrow task and returns

* ``found``: ``map<string, array<string>>`` from pick name to values, and
* ``cards``: ``array<struct<set string, found map<string, array<string>>>>``,
  one entry per block, in document order,

leaving everything else (fallbacks, stripping, typing) to Spark expressions.
Only the columns needed are sent to Python; the HTML column is dropped from
the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import dom
from pricelens.functions.batches import pieces as small_batches
from pricelens.session import bound_batches, ship_library


@dataclass(frozen=True)
class Pick:
    """One named selection.

    ``css`` of None means the scope element itself (inside :class:`Cards`).
    ``get`` is ``text``, ``attr:<name>`` (elements without the attribute are
    skipped), ``exists``, ``child_count`` or ``child_text:<i>`` (text of the
    i-th child node, text nodes included). ``every`` takes all matches instead
    of the first; ``within`` first narrows the scope to the first match of
    another selector.
    """
    name: str
    css: str | None
    get: str = "text"
    every: bool = False
    within: str | None = None


@dataclass(frozen=True)
class Cards:
    """Repeated blocks matching ``css``, each evaluated with ``picks``."""
    name: str
    css: str
    picks: tuple = field(default_factory=tuple)


@dataclass(frozen=True)
class Profile:
    picks: tuple = field(default_factory=tuple)
    cards: tuple = field(default_factory=tuple)


FOUND_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
CARDS_TYPE = T.ArrayType(T.StructType([T.StructField("set", T.StringType()),
                                       T.StructField("found", FOUND_TYPE)]))
_ARROW_FOUND = pa.map_(pa.string(), pa.list_(pa.string()))
_ARROW_CARDS = pa.list_(pa.struct([("set", pa.string()), ("found", _ARROW_FOUND)]))


class _Compiled:
    def __init__(self, profiles: Mapping[str, Profile]):
        self.cache: dict = {}
        self.profiles = profiles

    def sel(self, css: str | None):
        if css is None:
            return None
        if css not in self.cache:
            self.cache[css] = dom.compile_selector(css)
        return self.cache[css]


def _value(node, get: str):
    if get == "text":
        return dom.text_of(node)
    if get.startswith("attr:"):
        return node.attrs.get(get[5:]) if isinstance(node, dom.Element) else None
    if get == "exists":
        return "1"
    if get == "child_count":
        return str(len(node.children))
    if get.startswith("child_text:"):
        i = int(get[11:])
        return dom.text_of(node.children[i]) if i < len(node.children) else None
    raise ValueError(f"unknown pick kind {get!r}")


def _run_pick(doc, pick: Pick, scope, comp: _Compiled) -> list[str]:
    if pick.within is not None:
        narrowed = dom.select(doc, comp.sel(pick.within), scope, first=True)
        if not narrowed:
            return []
        scope = narrowed[0]
    if pick.css is None:
        nodes = [scope]
    else:
        nodes = dom.select(doc, comp.sel(pick.css), scope, first=not pick.every)
    out = []
    for node in nodes:
        v = _value(node, pick.get)
        if v is None:
            continue
        out.append(v)
        if pick.get == "exists":
            break
    return out


def extract(html: str, profile: Profile, comp: _Compiled):
    """Evaluate one profile on one page: ``(found, cards)`` as Python values."""
    doc = dom.parse(html)
    found = [(p.name, _run_pick(doc, p, None, comp)) for p in profile.picks]
    cards = []
    for c in profile.cards:
        for block in dom.select(doc, comp.sel(c.css)):
            cards.append({"set": c.name,
                          "found": [(p.name, _run_pick(doc, p, block, comp)) for p in c.picks]})
    return found, cards


def _select_batches(profiles: Mapping[str, Profile], keep: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comp = _Compiled(profiles)
        # A few pages at a time: what is selected takes far more memory than its text.
        for batch in small_batches(batches, "_html"):
            htmls = batch.column("_html").to_pylist()
            names = batch.column("_profile").to_pylist()
            found_col, cards_col = [], []
            for html, name in zip(htmls, names):
                profile = profiles.get(name) if name is not None else None
                if html is None or profile is None:
                    found_col.append([])
                    cards_col.append([])
                    continue
                found, cards = extract(html, profile, comp)
                found_col.append(found)
                cards_col.append(cards)
            arrays = [batch.column(c) for c in keep]
            arrays += [pa.array(found_col, type=_ARROW_FOUND),
                       pa.array(cards_col, type=_ARROW_CARDS)]
            yield pa.RecordBatch.from_arrays(arrays, names=list(keep) + ["found", "cards"])

    return run


def html_select(df: DataFrame, profiles: Mapping[str, Profile], profile: Column,
                html: str = "html", keep: Sequence[str] | None = None) -> DataFrame:
    """Parse ``html`` once per row and evaluate the row's profile.

    ``profile`` is an expression naming the profile of each row (rows whose
    profile is unknown or null get empty results). ``keep`` are the columns
    carried through (default: all but ``html``).
    """
    keep = [c for c in (keep or df.columns) if c != html]
    src = df.select(*keep, F.col(html).alias("_html"), profile.alias("_profile"))
    schema = T.StructType([df.schema[c] for c in keep]
                          + [T.StructField("found", FOUND_TYPE),
                             T.StructField("cards", CARDS_TYPE)])
    ship_library()
    bound_batches(df.sparkSession)
    return src.mapInArrow(_select_batches(dict(profiles), keep), schema)


def first(found: Column | str, name: str) -> Column:
    """The first value of a pick, null when it found nothing."""
    found = F.col(found) if isinstance(found, str) else found
    return F.try_element_at(F.try_element_at(found, F.lit(name)), F.lit(1))


def values(found: Column | str, name: str) -> Column:
    """All values of a pick (an empty array when it found nothing)."""
    found = F.col(found) if isinstance(found, str) else found
    return F.coalesce(F.try_element_at(found, F.lit(name)), F.array().cast("array<string>"))


def exists(found: Column | str, name: str) -> Column:
    return F.size(values(found, name)) > 0
