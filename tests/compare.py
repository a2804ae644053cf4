"""Comparison of a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["raw_listings", "fx_rates", "crawl_targets", "visited_urls", "page_snapshots",
          "listing_csv_chunks"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def assert_same_rows(spark_rows, names: list[str], expected: list[tuple], keys: list[str],
                     rel: float = 1e-9) -> None:
    """Rows match by key, every value equal (floats within ``rel``)."""
    got = {tuple(_norm(r[k]) for k in keys): r for r in spark_rows}
    want = {tuple(_norm(row[names.index(k)]) for k in keys): row for row in expected}
    assert len(got) == len(spark_rows), "duplicate keys in the Spark result"
    assert len(want) == len(expected), "duplicate keys in the expected rows"
    missing = set(want) - set(got)
    extra = set(got) - set(want)
    assert not missing and not extra, (
        f"{len(missing)} missing, {len(extra)} extra; e.g. missing {list(missing)[:2]}, "
        f"extra {list(extra)[:2]}")
    bad = []
    for key, row in want.items():
        mine = got[key]
        for i, name in enumerate(names):
            if not _close(mine[name], row[i], rel):
                bad.append((key, name, mine[name], row[i]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:3]}"
