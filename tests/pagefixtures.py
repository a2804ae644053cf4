"""Made-up retailer pages for the tests (invented markup, not real captures)."""

from __future__ import annotations

import datetime as dt

from pricelens.sources.schemas import PAGE_SNAPSHOTS

U = "ux-labels-values"
T0 = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)


def ebay_spec(shape_key: str, value: str, last_row: bool = False, inline: bool = True) -> str:
    parts = [U] + ([f"{U}--inline"] if inline else []) + ["col-6"]
    if last_row:
        parts.append(f"{U}__column-last-row")
    parts.append(f"{U}--{shape_key}")
    return (f'<dl class="{" ".join(parts)}"><dt>L</dt><dd class="{U}__values"><div><span>'
            f"{value}</span></div></dd></dl>")


def ebay_product(specs: str, price: str | None, promo: bool) -> str:
    price_html = (f'<div data-testid="x-price-primary"><span> {price} </span></div>'
                  if price is not None else "")
    promo_html = '<div class="vim d-sme-atf">Save</div>' if promo else ""
    return (f"<html><body><h1>t</h1><p>Condition: Used<br><div>{specs}</div>{price_html}"
            f"{promo_html}<script>var a = '<b>';</script></body></html>")


def ebay_results(links: list[str | None], container: bool = True) -> str:
    items = "".join(
        f'<li><a class="s-item__link"{"" if h is None else f" href={chr(34)}{h}{chr(34)}"}>x</a></li>'
        for h in links)
    cls = "srp-results srp-list clearfix" if container else "srp-results srp-grid"
    return f'<html><body><ul class="{cls}">{items}</ul></body></html>'


def flipkart_card(title: str | None, bullets: list[str], price: str, list_price: bool) -> str:
    t = f'<div class="KzDlHZ">{title}</div>' if title is not None else ""
    lis = "".join(f"<li>{b}</li>" for b in bullets)
    lp = '<div class="yRaY8j ZYYwLA">₹99,999</div>' if list_price else ""
    return ('<div class="cPHDOP col-12-12"><div><div><div><a><div class="yKfJKb row">'
            f'{t}<ul class="G4BRas">{lis}</ul><div class="Nx9bqj _4b5DiR">{price}</div>{lp}'
            "</div></a></div></div></div></div>")


def flipkart_results(cards: list[str], container: bool = True) -> str:
    cls = "DOjaWF gdgoEp" if container else "DOjaWF other"
    head = '<div class="cPHDOP col-12-12"><div>Showing results</div></div>'
    return f'<html><body><div class="{cls}">{head}{"".join(cards)}</div></body></html>'


def reliance_results(paths: list[str]) -> str:
    items = "".join(f'<li><div><a href=" {p} ">x</a></div></li>' for p in paths)
    return f'<html><body><div class="pl__container"><ul>{items}</ul></div></body></html>'


def reliance_product(rows: list[tuple[str, str]], price: str, promo: bool,
                     spaced: tuple[str, str] | None = None) -> str:
    cells = "".join(f'<div class="s"><div>{k}</div><div>{v}</div></div>' for k, v in rows)
    if spaced:
        cells += f'<div class="s"> <div>{spaced[0]}</div> <div>{spaced[1]}</div></div>'
    li = ('<li class="pdp__priceSection__priceListText"><span class="TextWeb__Text-sc-1cyx778-0">'
          f"{price}</span></li>")
    if promo:
        li += ('<li class="pdp__priceSection__priceListText">'
               '<span class="TextWeb__Text-sc-1cyx778-0">MRP ₹1</span></li>')
    return (f'<html><body><ul>{li}</ul><div id="pdp__specification"><section><ul>{cells}'
            "</ul></section></div></body></html>")


def snapshot(page_id, website, category, kind, page_number, url, html, status=200, attempt=1,
             run_id="run-a", minutes=0, target_id=1):
    return (page_id, run_id, target_id, website, category, attempt, kind, page_number, url,
            status, T0 + dt.timedelta(minutes=minutes), html)


def frame(spark, rows):
    return spark.createDataFrame(rows, PAGE_SNAPSHOTS)


TARGETS = [
    (1, "ebay", "laptops", "https://e.example/s?q=l&_pgn=1", "_pgn=", 1, 3, "https://e.example"),
    (2, "flipkart", "smartphones", "https://f.example/s?q=s&page=1", "&page=", 1, 3,
     "https://f.example"),
    (3, "reliancedigital", "tablets", "https://r.example/t?x=1&page=0", "&page=", 0, 2,
     "https://r.example"),
]


def targets(spark):
    from pricelens.sources.schemas import CRAWL_TARGETS

    return spark.createDataFrame(TARGETS, CRAWL_TARGETS)
