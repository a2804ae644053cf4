"""What to read from each retailer's pages: selector profiles, held as data.

Profile names are ``<website>:<kind>`` with ``kind`` either ``results`` (a list
page) or ``product`` (a detail page).
"""

from __future__ import annotations

from pricelens.operators.markup import Cards, Pick, Profile

# eBay item specifics: for each field, the class attribute of the label/value
# block in priority order (English, French, German and Italian page variants).
# The value is the first matching block's child with class
# "ux-labels-values__values".
EBAY_SPEC_BLOCKS = {
    "brand": [
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--brand",
        "ux-labels-values col-6 ux-labels-values--marque",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--marke",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--marca",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values__column-last-row ux-labels-values--brand",
    ],
    "model": [
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--model",
        "ux-labels-values col-6 ux-labels-values__column-last-row ux-labels-values--modèle",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--modell",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--modello",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values__column-last-row ux-labels-values--model",
    ],
    "processor": [
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--processor",
        "ux-labels-values col-6 ux-labels-values--processeur",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--prozessor",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--processore",
    ],
    "ram": [
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--ram",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values__column-last-row ux-labels-values--ram",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--ramSize",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values__column-last-row ux-labels-values--arbeitsspeichergröße",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--memoriaRam",
    ],
    "storage": [
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--storageCapacity",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values__column-last-row ux-labels-values--storageCapacity",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--hardDriveCapacity",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--ssdCapacity",
        "ux-labels-values col-6 ux-labels-values--capacitéDeStockage",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values__column-last-row ux-labels-values--speicherkapazität",
        "ux-labels-values ux-labels-values--inline col-6 ux-labels-values--capacitàDiMemorizzazione",
    ],
}
EBAY_SPEC_VALUE = '[class="ux-labels-values__values"]'
EBAY_PRICE = '[data-testid="x-price-primary"]'
EBAY_PROMOTION = '[class="vim d-sme-atf"]'
EBAY_RESULTS = '[class="srp-results srp-list clearfix"]'
EBAY_LINK = 'ul a[class="s-item__link"]'

FLIPKART_RESULTS = "[class='DOjaWF gdgoEp']"
FLIPKART_CARD = ("[class='DOjaWF gdgoEp'] > [class='cPHDOP col-12-12'] > div > div > div > a"
                 " > [class='yKfJKb row']")
FLIPKART_TITLE = ".KzDlHZ"
FLIPKART_PRICE = "[class='Nx9bqj _4b5DiR']"
FLIPKART_LIST_PRICE = "[class='yRaY8j ZYYwLA']"
FLIPKART_BULLETS = ".G4BRas"

RELIANCE_LINK = ".pl__container > ul > li > div > a"
RELIANCE_SPEC_ROW = "#pdp__specification > section > ul > div"
RELIANCE_PRICE_ROW = "li[class='pdp__priceSection__priceListText']:nth-child({n}) > .TextWeb__Text-sc-1cyx778-0"


def ebay_spec_pick(field: str, i: int) -> str:
    return f"{field}.{i}"


PROFILES = {
    "ebay:results": Profile(picks=(
        Pick("container", EBAY_RESULTS, "exists"),
        Pick("links", EBAY_LINK, "attr:href", every=True, within=EBAY_RESULTS),
    )),
    "ebay:product": Profile(picks=tuple(
        Pick(ebay_spec_pick(f, i), f'[class="{block}"] > {EBAY_SPEC_VALUE}')
        for f, blocks in EBAY_SPEC_BLOCKS.items() for i, block in enumerate(blocks)
    ) + (
        Pick("price", EBAY_PRICE),
        Pick("promotion", EBAY_PROMOTION, "exists"),
    )),
    "flipkart:results": Profile(
        picks=(Pick("container", FLIPKART_RESULTS, "exists"),),
        cards=(Cards("card", FLIPKART_CARD, (
            Pick("title", FLIPKART_TITLE),
            Pick("price", FLIPKART_PRICE),
            Pick("list_price", FLIPKART_LIST_PRICE, "exists"),
            Pick("bullets", "li", every=True, within=FLIPKART_BULLETS),
        )),)),
    "reliancedigital:results": Profile(picks=(
        Pick("container", RELIANCE_LINK, "exists"),
        Pick("links", RELIANCE_LINK, "attr:href", every=True),
    )),
    "reliancedigital:product": Profile(
        picks=(
            Pick("price", RELIANCE_PRICE_ROW.format(n=1)),
            Pick("promotion_2", RELIANCE_PRICE_ROW.format(n=2), "exists"),
            Pick("promotion_3", RELIANCE_PRICE_ROW.format(n=3), "exists"),
        ),
        cards=(Cards("spec", RELIANCE_SPEC_ROW, (
            Pick("children", None, "child_count"),
            Pick("label", None, "child_text:0"),
            Pick("value", None, "child_text:1"),
        )),)),
}

# Result pages that lack this container end a crawl category (no products).
STOP_WITHOUT_CONTAINER = ("ebay", "flipkart")
