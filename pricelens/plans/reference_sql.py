"""DuckDB SQL stating the results of the cleaning, statistics and crawl jobs.

Each statement runs over the input tables registered as views under their
names and returns what the job of the same name returns. The tests compare
every job with its statement; DuckDB's regular expressions are RE2, so the
white-space class is spelled out and word boundaries are ASCII ones.
"""

from __future__ import annotations

from pricelens.functions.text import NULL_TOKENS, WS_CHARS

_WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WS_CHARS) + ")"
_WS_RE = "[" + "".join(
    {"\t": r"\t", "\n": r"\n", "\r": r"\r"}.get(c, f"\\x{{{ord(c):x}}}") for c in WS_CHARS) + "]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_UNSIGNED = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
TEXT = ["brand", "model", "processor", "ram", "storage", "price"]
LISTING = ["brand", "model", "processor", "ram", "storage", "price", "website", "category",
           "scraping_date", "promotion"]
KEY = ["website", "category", "brand", "model", "processor", "ram", "storage", "scraping_date"]


def strip(x: str) -> str:
    return f"trim({x}, {_WS_SQL})"


def null_token(x: str) -> str:
    return f"CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END"


def capacity_rest(x: str) -> str:
    return strip(f"regexp_replace({x}, 'Up to|{_WS_RE}?GB', '', 'g')")


def decimal_or_null(x: str, pattern: str = _DECIMAL) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{pattern}') THEN CAST({x} AS DOUBLE) END"


def format_gb(x: str) -> str:
    return f"CAST(CAST(trunc({x}) AS BIGINT) AS VARCHAR) || ' GB'"


def clean_model(brand: str, model: str) -> str:
    cut = strip(f"replace(split_part({model}, ',', 1), '(2024) with Touch screen', '')")
    b = f"lower({strip(brand)})"
    return (f"CASE WHEN {brand} IS NULL OR {model} IS NULL THEN {model} "
            f"WHEN starts_with(lower({cut}), {b}) THEN {strip(f'substr({cut}, length({b}) + 1)')} "
            f"ELSE {cut} END")


def _tokens_select(source: str = "raw_listings") -> str:
    cols = ", ".join(f"{null_token(c)} AS {c}" if c in TEXT else c for c in LISTING)
    return f"SELECT DISTINCT src_order, {cols} FROM {source}"


_PROCESSOR_STEPS = f"""
p1 AS (SELECT src_order, processor AS p0,
  regexp_replace(regexp_replace(processor, '\\([^\\n]*?\\)', '', 'g'),
    '(?i)\\b(up to|GHz|Turbo Frequency|Base Frequency|Cache|Threads|Cores|TOPs|AI)\\b', '', 'g')
    AS s FROM tok),
p2 AS (SELECT src_order, p0, string_split({strip("trim(replace(trim(s, '.'), ':', ''), '\"')")},
  ',') AS parts FROM p1),
p3 AS (SELECT src_order, p0, CASE WHEN len(parts) = 1 OR length(parts[1]) > length(parts[2])
  THEN parts[1] ELSE parts[2] END AS s FROM p2),
p4 AS (SELECT src_order, p0, {strip(f"regexp_replace(regexp_replace(s, '(?i)\\b(Processor|Mobile Processor|CPU)\\b', '', 'g'), '{_WS_RE}+', ' ', 'g')")} AS s FROM p3),
proc AS (SELECT src_order, CASE WHEN p0 IS NULL THEN NULL ELSE
  {strip("regexp_replace(s, '^[0-9]+[^\\n][0-9]+', ' ')")} END AS processor FROM p4)"""

_RATE = """
rate AS (SELECT t.src_order, arg_min(f.marker, f.priority) AS marker,
  COALESCE(arg_min(f.usd_rate, f.priority), 1.0) AS usd_rate
  FROM tok t LEFT JOIN fx_rates f ON contains(t.price, f.marker) GROUP BY t.src_order)"""


def _usd(price: str, rate: str) -> str:
    digits = f"replace(regexp_replace({price}, '[^0-9.,]', '', 'g'), ',', '')"
    value = decimal_or_null(digits, _UNSIGNED)
    return (f"CASE WHEN {price} IS NULL OR {strip(price)} = '' THEN NULL "
            f"ELSE CAST(printf('%.2f', ({value}) * {rate}) AS DOUBLE) END")


def _modes(source: str, group: str = "website, category") -> str:
    def one(col: str) -> str:
        return (f"{col}_mode AS (SELECT {group}, v AS {col}_mode FROM (SELECT {group}, v, "
                f"row_number() OVER (PARTITION BY {group} ORDER BY n DESC, v) AS r FROM "
                f"(SELECT {group}, {col}_gb AS v, count(*) AS n FROM {source} "
                f"WHERE {col}_gb IS NOT NULL GROUP BY ALL)) WHERE r = 1)")
    return one("ram") + ",\n" + one("storage")


_CAP = f"""
cap0 AS (SELECT *, {capacity_rest('ram')} AS ram_r, {capacity_rest('storage')} AS storage_r FROM tok),
cap AS (SELECT * EXCLUDE (ram_r, storage_r), {decimal_or_null('ram_r')} AS ram_gb,
  {decimal_or_null('storage_r')} AS storage_gb FROM cap0),
{_modes('cap')},
imp AS (SELECT c.src_order, c.website, c.category,
  COALESCE(c.ram_gb, rm.ram_mode) AS ram_gb, COALESCE(c.storage_gb, sm.storage_mode) AS storage_gb
  FROM cap c LEFT JOIN ram_mode rm USING (website, category)
  LEFT JOIN storage_mode sm USING (website, category))"""

_CLEANED = f"""WITH tok AS ({_tokens_select()}),
{_CAP},
{_RATE},
{_PROCESSOR_STEPS},
cleaned AS (SELECT t.src_order, lower(t.brand) AS brand,
  COALESCE(lower({clean_model('t.brand', 't.model')}), 'nan') AS model,
  lower(p.processor) AS processor, lower({format_gb('i.ram_gb')}) AS ram,
  lower({format_gb('i.storage_gb')}) AS storage, {_usd('t.price', 'r.usd_rate')} AS price,
  lower(t.website) AS website, lower(t.category) AS category, t.scraping_date,
  lower(t.promotion) AS promotion
  FROM tok t JOIN imp i USING (src_order) JOIN rate r USING (src_order)
  JOIN proc p USING (src_order))"""

_KEY = ", ".join(KEY)
CLEAN_LISTINGS_SQL = f"""{_CLEANED}
SELECT src_order, {", ".join(LISTING)} FROM (SELECT *, row_number() OVER (
  PARTITION BY {_KEY} ORDER BY price, src_order) AS r FROM cleaned
  WHERE brand IS NOT NULL AND price IS NOT NULL AND processor IS NOT NULL
  AND scraping_date IS NOT NULL) WHERE r = 1"""

APPLY_NULL_TOKENS_SQL = _tokens_select()

PARSE_CAPACITY_SQL = f"""WITH tok AS ({_tokens_select()}),
{_CAP.split(',' + chr(10) + 'ram_mode')[0]}
SELECT src_order, ram_gb, storage_gb FROM cap"""

CAPACITY_MODES_SQL = f"""WITH tok AS ({_tokens_select()}),
{_CAP}
SELECT website, category, count(*) AS rows, any_value(rm.ram_mode) AS ram_mode,
  any_value(sm.storage_mode) AS storage_mode, count(c.ram_gb) AS ram_parsed,
  count(c.storage_gb) AS storage_parsed
FROM cap c LEFT JOIN ram_mode rm USING (website, category)
LEFT JOIN storage_mode sm USING (website, category) GROUP BY website, category"""

IMPUTE_MODE_SQL = f"""WITH tok AS ({_tokens_select()}),
{_CAP}
SELECT src_order, website, category, ram_gb, storage_gb FROM imp"""

FORMAT_CAPACITY_SQL = f"""WITH tok AS ({_tokens_select()}),
{_CAP}
SELECT src_order, {format_gb('ram_gb')} AS ram, {format_gb('storage_gb')} AS storage FROM imp"""

DETECT_CURRENCY_SQL = f"""WITH tok AS ({_tokens_select()}),
{_RATE}
SELECT t.src_order,
  CASE WHEN t.price IS NULL OR {strip('t.price')} = '' THEN NULL ELSE r.marker END AS marker,
  CASE WHEN t.price IS NULL OR {strip('t.price')} = '' THEN NULL ELSE r.usd_rate END AS usd_rate
FROM tok t JOIN rate r USING (src_order)"""

PRICE_TO_USD_SQL = f"""WITH tok AS ({_tokens_select()}),
{_RATE}
SELECT t.src_order, {_usd('t.price', 'r.usd_rate')} AS price_usd
FROM tok t JOIN rate r USING (src_order)"""

CLEAN_MODEL_SQL = f"""WITH tok AS ({_tokens_select()})
SELECT src_order, {clean_model('brand', 'model')} AS model FROM tok"""

CLEAN_PROCESSOR_SQL = f"""WITH tok AS ({_tokens_select()}),
{_PROCESSOR_STEPS}
SELECT src_order, processor FROM proc"""

LOWERCASE_STRINGS_SQL = f"""WITH tok AS ({_tokens_select()})
SELECT src_order, {", ".join(f"lower({c}) AS {c}" if c != "scraping_date" else c
                             for c in LISTING)} FROM tok"""

DROP_INCOMPLETE_SQL = f"""WITH tok AS ({_tokens_select()}),
{_RATE}
SELECT src_order, brand, COALESCE(model, 'nan') AS model, processor, ram, storage, price,
  website, category, scraping_date, promotion FROM (
  SELECT t.* EXCLUDE (price), {_usd('t.price', 'r.usd_rate')} AS price
  FROM tok t JOIN rate r USING (src_order))
WHERE brand IS NOT NULL AND price IS NOT NULL"""

DROP_NULL_KEYS_SQL = f"""SELECT * FROM ({_tokens_select()})
WHERE processor IS NOT NULL AND scraping_date IS NOT NULL"""

DEDUP_EXACT_SQL = f"""SELECT min(src_order) AS src_order, {", ".join(LISTING)},
  count(DISTINCT src_order) AS copies FROM raw_listings GROUP BY {", ".join(LISTING)}"""

CHEAPEST_LISTING_SQL = f"""WITH tok AS ({_tokens_select()}),
{_RATE},
priced AS (SELECT t.* EXCLUDE (price), {_usd('t.price', 'r.usd_rate')} AS price
  FROM tok t JOIN rate r USING (src_order))
SELECT src_order, {", ".join(LISTING)} FROM (SELECT *, row_number() OVER (
  PARTITION BY {_KEY} ORDER BY price, src_order) AS r FROM priced
  WHERE price IS NOT NULL AND {" AND ".join(f"{k} IS NOT NULL" for k in KEY)}) WHERE r = 1"""

CLEANING_FUNNEL_SQL = f"""{_CLEANED},
complete AS (SELECT * EXCLUDE (src_order) FROM cleaned
  WHERE brand IS NOT NULL AND price IS NOT NULL),
combos AS (SELECT DISTINCT * FROM complete),
keyed AS (SELECT * FROM combos WHERE processor IS NOT NULL AND scraping_date IS NOT NULL),
products AS (SELECT DISTINCT {_KEY} FROM keyed),
s1 AS (SELECT website, category, count(*) AS raw,
  count(*) FILTER (WHERE brand IS NOT NULL AND price IS NOT NULL) AS with_brand_price
  FROM cleaned GROUP BY ALL),
s2 AS (SELECT website, category, count(*) AS distinct_rows FROM combos GROUP BY ALL),
s3 AS (SELECT website, category, count(*) AS with_keys FROM keyed GROUP BY ALL),
s4 AS (SELECT website, category, count(*) AS final FROM products GROUP BY ALL)
SELECT website, category, raw, with_brand_price, COALESCE(distinct_rows, 0) AS distinct_rows,
  COALESCE(with_keys, 0) AS with_keys, COALESCE(final, 0) AS final
FROM s1 LEFT JOIN s2 USING (website, category) LEFT JOIN s3 USING (website, category)
LEFT JOIN s4 USING (website, category)"""

_CLEAN_CTE = f"""WITH clean AS ({CLEAN_LISTINGS_SQL.replace(chr(10), chr(10) + '  ')})"""

PRICE_DESCRIBE_SQL = f"""{_CLEAN_CTE}
SELECT category, website, count(*) AS n, avg(price) AS mean, stddev_samp(price) AS std,
  min(price) AS min, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
  quantile_cont(price, 0.75) AS q75, max(price) AS max FROM clean GROUP BY category, website"""

AVG_PRICE_BY_SITE_SQL = f"""{_CLEAN_CTE}
SELECT category, website, count(*) AS n, avg(price) AS mean FROM clean GROUP BY ALL"""

PRICE_TREND_SQL = f"""{_CLEAN_CTE}
SELECT category, website, scraping_date, count(*) AS n, avg(price) AS mean
FROM clean GROUP BY ALL"""

_BOUNDS = """bounds AS (SELECT category,
  CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
  CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi
  FROM clean GROUP BY category)"""

PRICE_HISTOGRAM_SQL = f"""{_CLEAN_CTE},
{_BOUNDS},
binned AS (SELECT c.category, c.website,
  least(CAST(floor(30 * (c.price - b.lo) / (b.hi - b.lo)) AS BIGINT) + 1, 30) AS bin
  FROM clean c JOIN bounds b USING (category)),
counts AS (SELECT category, website, bin, count(*) AS n FROM binned GROUP BY ALL),
frame AS (SELECT DISTINCT category, website FROM clean)
SELECT f.category, f.website, CAST(k.bin AS INTEGER) AS bin,
  b.lo + (k.bin - 1) * (b.hi - b.lo) / 30 AS bin_start, b.lo + k.bin * (b.hi - b.lo) / 30 AS bin_end,
  COALESCE(c.n, 0) AS count
FROM frame f JOIN bounds b USING (category) CROSS JOIN range(1, 31) AS k(bin)
LEFT JOIN counts c ON c.category = f.category AND c.website = f.website AND c.bin = k.bin"""

PRICE_KDE_SQL = f"""{_CLEAN_CTE},
{_BOUNDS},
params AS (SELECT category, website, count(*) AS n, stddev_samp(price) AS s
  FROM clean GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(price) > 0),
grid AS (SELECT p.category, p.website, p.n, p.s * pow(p.n, -0.2) AS h, b.lo, b.hi,
  CAST(g.i AS INTEGER) AS point, b.lo + g.i * (b.hi - b.lo) / 199 AS x
  FROM params p JOIN bounds b USING (category) CROSS JOIN range(0, 200) AS g(i))
SELECT g.category, g.website, g.point, g.x, g.h AS bandwidth,
  sum(exp(-0.5 * pow((g.x - c.price) / g.h, 2))) * ((g.hi - g.lo) / 30) / (g.h * sqrt(2 * pi()))
  AS curve
FROM grid g JOIN clean c ON c.category = g.category AND c.website = g.website
GROUP BY g.category, g.website, g.point, g.x, g.h, g.lo, g.hi"""

PAGE_FRONTIER_SQL = """SELECT target_id, website, category, CAST(p AS INTEGER) AS page_number,
  CASE WHEN strpos(url, page_param || CAST(first_page AS VARCHAR)) > 0 THEN
    substr(url, 1, strpos(url, page_param || CAST(first_page AS VARCHAR)) - 1)
    || page_param || CAST(p AS VARCHAR)
    || substr(url, strpos(url, page_param || CAST(first_page AS VARCHAR))
              + length(page_param || CAST(first_page AS VARCHAR)))
  ELSE url END AS url
FROM crawl_targets, range(first_page, first_page + max_pages) AS r(p)"""

VISITED_LEDGER_SQL = f"""SELECT DISTINCT run_id, website, category, {strip('url')} AS url
FROM visited_urls"""

DEDUP_PAGE_CAPTURES_SQL = """SELECT website, category, run_id, url,
  arg_min(page_id, (fetched_at, page_id)) AS page_id, arg_min(attempt, (fetched_at, page_id)) AS attempt,
  arg_min(kind, (fetched_at, page_id)) AS kind,
  arg_min(page_number, (fetched_at, page_id)) AS page_number,
  timezone('UTC', min(fetched_at)) AS fetched_at,
  count(DISTINCT page_id) AS captures
FROM page_snapshots WHERE status = 200 GROUP BY website, category, run_id, url"""

_PRODUCT = "category, brand, model, processor, ram, storage"
_NAMED_CTE = f"""{_CLEAN_CTE},
named AS (SELECT * FROM clean WHERE model NOT IN ('nan', ''))"""

CROSS_SITE_PRICE_GAP_SQL = f"""{_NAMED_CTE},
site AS (SELECT {_PRODUCT}, website, min(price) AS price FROM named GROUP BY ALL)
SELECT {_PRODUCT}, count(*) AS sites, map(list(website ORDER BY website),
  list(price ORDER BY website)) AS prices, first(website ORDER BY price, website) AS cheapest_site,
  CASE WHEN count(*) > 1 THEN round(max(price) - min(price), 2) END AS gap
FROM site GROUP BY {_PRODUCT}"""

PRICE_CHANGE_ALERTS_SQL = f"""{_NAMED_CTE},
daily AS (SELECT website, {_PRODUCT}, scraping_date, min(price) AS price FROM named GROUP BY ALL),
moved AS (SELECT *, lag(scraping_date) OVER w AS previous_date, lag(price) OVER w AS previous_price
  FROM daily WINDOW w AS (PARTITION BY website, {_PRODUCT} ORDER BY scraping_date))
SELECT *, CASE WHEN previous_price <> 0 THEN price / previous_price - 1 END AS change FROM moved
WHERE abs(CAST(price AS DECIMAL(18,2)) - CAST(previous_price AS DECIMAL(18,2))) * 10
  > CAST(previous_price AS DECIMAL(18,2))"""

BEST_DEALS_BY_SITE_SQL = f"""{_NAMED_CTE},
site AS (SELECT {_PRODUCT}, scraping_date, website, min(price) AS price FROM named GROUP BY ALL),
compared AS (SELECT *, price - min(price) OVER w AS excess, count(*) OVER w AS sites FROM site
  WINDOW w AS (PARTITION BY {_PRODUCT}, scraping_date))
SELECT category, website, count(*) AS compared, count_if(excess = 0) AS wins,
  count_if(excess = 0) / count(*) AS win_share,
  median(excess) FILTER (excess > 0) AS median_excess
FROM compared WHERE sites > 1 GROUP BY category, website"""

PROMOTION_SAVINGS_SQL = f"""{_CLEAN_CTE},
product AS (SELECT website, {_PRODUCT}, count(*) AS listings,
    count_if(promotion = 'discount') AS promoted,
    avg(price) FILTER (promotion = 'discount')
      / nullif(avg(price) FILTER (promotion IS DISTINCT FROM 'discount'), 0) AS ratio
  FROM clean GROUP BY ALL)
SELECT category, website, CAST(sum(listings) AS BIGINT) AS listings,
  CAST(sum(promoted) AS BIGINT) AS promoted,
  count(ratio) FILTER (model NOT IN ('nan', '')) AS products,
  median(ratio) FILTER (model NOT IN ('nan', '')) AS median_ratio
FROM product GROUP BY category, website"""

SUSPECT_PRICES_SQL = f"""{_NAMED_CTE},
judged AS (SELECT *, median(price) OVER w AS median, count(*) OVER w AS listings FROM named
  WINDOW w AS (PARTITION BY {_PRODUCT})),
texts AS (SELECT DISTINCT src_order, price AS raw_price FROM raw_listings)
SELECT src_order, website, {_PRODUCT}, scraping_date, price, raw_price, median
FROM judged JOIN texts USING (src_order)
WHERE listings >= 5 AND (CAST(price AS DECIMAL(18,3)) > 3 * CAST(median AS DECIMAL(18,3))
  OR 3 * CAST(price AS DECIMAL(18,3)) < CAST(median AS DECIMAL(18,3)))"""

_WORDS = f"list_distinct(regexp_split_to_array({strip('model')}, '{_WS_RE}+'))"
MATCH_PRODUCTS_SQL = f"""{_CLEAN_CTE},
offers AS (SELECT *, {_WORDS} AS words FROM (SELECT category, website, {strip('brand')} AS brand, ram,
  storage, model, median(price) AS price FROM clean GROUP BY ALL) WHERE len({_WORDS}) > 1),
fitting AS (SELECT a.* EXCLUDE (words), b.website AS other_website, b.model AS other_model,
  b.price AS other_price, row_number() OVER (PARTITION BY a.category, a.website, a.brand, a.ram,
    a.storage, a.model, b.website ORDER BY len(b.words) DESC, b.model) AS place
  FROM offers a JOIN offers b ON a.category = b.category AND a.brand = b.brand
    AND a.ram IS NOT DISTINCT FROM b.ram AND a.storage IS NOT DISTINCT FROM b.storage
    AND a.website <> b.website AND list_has_all(a.words, b.words))
SELECT * EXCLUDE (place) FROM fitting WHERE place = 1"""

RIVAL_PRICES_SQL = f"""{_NAMED_CTE},
daily AS (SELECT website, {_PRODUCT}, scraping_date, min(price) AS price FROM named GROUP BY ALL),
earlier AS (SELECT a.*, b.website AS other_website, b.scraping_date AS other_date,
  b.price AS other_price, row_number() OVER (PARTITION BY a.website, a.category, a.brand, a.model,
    a.processor, a.ram, a.storage, a.scraping_date, b.website ORDER BY b.scraping_date DESC) AS place
  FROM daily a JOIN daily b ON a.category = b.category AND a.brand = b.brand AND a.model = b.model
    AND a.processor = b.processor AND a.ram IS NOT DISTINCT FROM b.ram
    AND a.storage IS NOT DISTINCT FROM b.storage AND a.website <> b.website
    AND b.scraping_date <= a.scraping_date)
SELECT * EXCLUDE (place), round(price - other_price, 2) AS gap FROM earlier WHERE place = 1"""

PRICE_INDEX_SQL = f"""{_NAMED_CTE},
monthly AS (SELECT website, {_PRODUCT}, CAST(date_trunc('month', scraping_date) AS DATE) AS month,
  median(price) AS price FROM named WHERE price > 0 GROUP BY ALL),
months AS (SELECT *, lag(month) OVER (PARTITION BY category, website ORDER BY month) AS before
  FROM (SELECT DISTINCT category, website, month FROM monthly)),
ratios AS (SELECT m.category, m.website, m.month, count(b.price) AS matched, median(a.price / b.price) AS ratio
  FROM months m JOIN monthly a USING (category, website, month) LEFT JOIN monthly b
    ON b.category = a.category AND b.website = a.website AND b.month = m.before AND b.brand = a.brand
    AND b.model = a.model AND b.processor = a.processor AND b.ram IS NOT DISTINCT FROM a.ram
    AND b.storage IS NOT DISTINCT FROM a.storage
  GROUP BY ALL)
SELECT *, 100 * product(coalesce(ratio, 1)) OVER (PARTITION BY category, website ORDER BY month) AS "index"
FROM ratios"""

ORACLES: dict[str, str] = {
    "apply_null_tokens": APPLY_NULL_TOKENS_SQL,
    "parse_capacity": PARSE_CAPACITY_SQL,
    "capacity_modes": CAPACITY_MODES_SQL,
    "impute_mode": IMPUTE_MODE_SQL,
    "format_capacity": FORMAT_CAPACITY_SQL,
    "detect_currency": DETECT_CURRENCY_SQL,
    "price_to_usd": PRICE_TO_USD_SQL,
    "clean_model": CLEAN_MODEL_SQL,
    "clean_processor": CLEAN_PROCESSOR_SQL,
    "lowercase_strings": LOWERCASE_STRINGS_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "drop_null_keys": DROP_NULL_KEYS_SQL,
    "dedup_exact": DEDUP_EXACT_SQL,
    "cheapest_listing": CHEAPEST_LISTING_SQL,
    "clean_listings": CLEAN_LISTINGS_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "price_describe": PRICE_DESCRIBE_SQL,
    "avg_price_by_site": AVG_PRICE_BY_SITE_SQL,
    "price_trend": PRICE_TREND_SQL,
    "price_histogram": PRICE_HISTOGRAM_SQL,
    "price_kde": PRICE_KDE_SQL,
    "page_frontier": PAGE_FRONTIER_SQL,
    "visited_ledger": VISITED_LEDGER_SQL,
    "dedup_page_captures": DEDUP_PAGE_CAPTURES_SQL,
    "cross_site_price_gap": CROSS_SITE_PRICE_GAP_SQL,
    "price_change_alerts": PRICE_CHANGE_ALERTS_SQL,
    "best_deals_by_site": BEST_DEALS_BY_SITE_SQL,
    "promotion_savings": PROMOTION_SAVINGS_SQL,
    "suspect_prices": SUSPECT_PRICES_SQL,
    "match_products": MATCH_PRODUCTS_SQL,
    "rival_prices": RIVAL_PRICES_SQL,
    "price_index": PRICE_INDEX_SQL,
}
