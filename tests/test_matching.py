"""Set-containment matching on made-up listings."""

from __future__ import annotations

import random

from pricelens.operators import matching

CLEAN = "category string, website string, brand string, ram string, storage string, model string, price double"


def test_offers_match_all_pairs_when_every_word_is_common(spark, monkeypatch):
    monkeypatch.setattr(matching, "PART", 3)
    rng = random.Random(8)
    words = "pulse 12 pro max lilac lite".split()  # so few words that each one is split over tasks
    rows = []
    for _ in range(150):
        model = rng.choice([" ", " ", "  "]).join(rng.choices(words, k=rng.randint(1, 6)))
        rows.append(("phones", rng.choice("abc"), rng.choice(["korvan", " korvan "]), None,
                     rng.choice(["8 gb", None]), model, float(rng.randint(1, 9))))
    offers: dict = {}
    for category, site, brand, ram, storage, model, price in rows:
        if len(set(model.split())) > 1:
            offers.setdefault((category, site, brand.strip(), ram, storage, model), []).append(price)
    typical = {k: (sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2]) / 2 for k, v in offers.items()}
    want = set()
    for a, price in typical.items():
        for site in set("abc") - {a[1]}:
            fits = [b for b in typical if b[1] == site and b[4] == a[4] and set(b[5].split()) <= set(a[5].split())]
            if fits:
                best = min(fits, key=lambda b: (-len(set(b[5].split())), b[5]))
                want.add((*a, price, site, best[5], typical[best]))
    found = matching.matching_offers(spark.createDataFrame(rows, CLEAN)).select(
        "category", "website", "brand", "ram", "storage", "model", "price", "other_website", "other_model",
        "other_price").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 50


def test_no_listings_give_no_matches(spark):
    assert matching.matching_offers(spark.createDataFrame([], CLEAN)).count() == 0
