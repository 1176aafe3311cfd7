"""DuckDB reference SQL of the jobs with an exact answer, used to test them.

Each constant reads the raw tables (``listings``, ``listing_lines``,
``listing_updates``) as views and computes one job's result independently of
the Spark code, from the same written rules. Shared steps (cleaning, lenient
loading) are spelled out once as SQL fragments and composed.
"""

from __future__ import annotations

# Python's whitespace set as an RE2 class (same set as shelfscope.functions.text.WS).
_WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _collapse(x: str) -> str:
    return _strip(f"regexp_replace({x}, '{_WS}+', ' ', 'g')")


def _nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _lenient(x: str) -> str:
    t = _strip(x)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({t}, '{_NUMBER}') AND isfinite({v}) THEN {v} END)"


def _flag(x: str) -> str:
    w = f"lower({_strip(x)})"
    return f"(CASE WHEN {_lenient(x)} IS NOT NULL THEN {_lenient(x)} <> 0 WHEN {w} = 'true' THEN true WHEN {w} = 'false' THEN false END)"


_FIELD = r""",[ \t]*("(?:[^"]|"")*$|"(?:[^"]|"")*"[^,]*|[^,]*)"""
_UNQUOTE = (
    "lambda f: CASE WHEN regexp_matches(f, '^\"(?:[^\"]|\"\")*$') THEN replace(f[2:], '\"\"', '\"') "
    "WHEN starts_with(f, '\"') THEN replace(regexp_extract(f, '^\"((?:[^\"]|\"\")*)\"', 1), '\"\"', '\"') "
    "|| regexp_replace(regexp_extract(f, '(?s)^\"(?:[^\"]|\"\")*\"(.*)$', 1), '[ \\t]+$', '') "
    "ELSE regexp_replace(f, '[ \\t]+$', '') END"
)
_RAW_FIELDS = f"regexp_extract_all(',' || line, '{_FIELD}', 1)"
PARSED_LINES = f"""parsed AS (
  SELECT file_name, line_no, line, {_RAW_FIELDS} AS raw_fields,
         list_transform({_RAW_FIELDS}, {_UNQUOTE}) AS fields
  FROM listing_lines)"""

_HEADER = [
    "asin", "title", "stars", "reviews", "price", "listPrice", "categoryName",
    "isBestSeller", "boughtInLastMonth", "discount_percent", "popularity_score", "price_diff",
]
_NUMERIC = {"stars", "reviews", "price", "listPrice", "boughtInLastMonth", "discount_percent", "popularity_score", "price_diff"}


def _loaded_cols() -> str:
    out = []
    for i, n in enumerate(_HEADER, start=1):
        f = f"fields[{i}]"
        if n in _NUMERIC:
            out.append(f"{_lenient(f)} AS {n}")
        elif n == "isBestSeller":
            out.append(f"{_flag(f)} AS {n}")
        else:
            out.append(f"{f} AS {n}")
    return ", ".join(out)


LOADED = f"""{PARSED_LINES},
loaded AS (
  SELECT file_name, line_no, {_loaded_cols()}
  FROM parsed
  WHERE regexp_replace(line, '{_WS}+', '', 'g') <> '' AND coalesce(fields[1] <> 'asin', true))"""

CLEANED = f"""raw AS (
  SELECT row_id, asin, title, {_nan_null('stars')} AS stars, reviews, {_nan_null('price')} AS price,
         {_nan_null('listPrice')} AS listPrice, categoryName, isBestSeller, boughtInLastMonth
  FROM listings),
mean_stars AS (SELECT avg(stars) AS m FROM raw),
firsts AS (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY asin ORDER BY row_id) = 1),
repaired AS (
  SELECT asin, {_strip('title')} AS title, coalesce(stars, (SELECT m FROM mean_stars)) AS stars,
         coalesce(reviews, 0)::BIGINT AS reviews, price,
         coalesce(CASE WHEN listPrice = 0 THEN NULL ELSE listPrice END, price) AS listPrice,
         {_collapse('categoryName')} AS categoryName, isBestSeller::INT AS isBestSeller,
         boughtInLastMonth::BIGINT AS boughtInLastMonth
  FROM firsts),
cleaned AS (
  SELECT *, CASE WHEN listPrice <> 0 THEN (listPrice - price) / listPrice * 100 END AS discount_percent,
         reviews * stars AS popularity_score, listPrice - price AS price_diff
  FROM repaired)"""

_SEGMENT = (
    "CASE WHEN price < 10 THEN '<$10' WHEN price < 25 THEN '$10-25' WHEN price < 50 THEN '$25-50' "
    "WHEN price < 100 THEN '$50-100' WHEN price < 250 THEN '$100-250' WHEN price < 500 THEN '$250-500' "
    "ELSE '$500+' END"
)

CLEAN_PRODUCTS = f"WITH {CLEANED} SELECT * FROM cleaned"
EXPORT_CLEANED_CSV = f"""WITH {CLEANED}
SELECT * REPLACE (nullif(title, '') AS title, nullif(categoryName, '') AS categoryName) FROM cleaned"""
AVG_RATING_BY_CATEGORY = f"""WITH {CLEANED}
SELECT categoryName, avg(stars) AS avg_rating FROM cleaned GROUP BY ALL
ORDER BY avg_rating DESC NULLS LAST, categoryName ASC NULLS LAST"""
PRICE_DISTRIBUTION = f"WITH {CLEANED} SELECT {_SEGMENT} AS price_segment, count(*) AS product_count FROM cleaned GROUP BY ALL"
BESTSELLERS_BY_CATEGORY = f"""WITH {CLEANED}
SELECT categoryName, count(*) AS bestseller_count FROM cleaned WHERE isBestSeller = 1 GROUP BY ALL
ORDER BY bestseller_count DESC, categoryName ASC NULLS LAST"""
DEMAND_BY_CATEGORY = f"""WITH {CLEANED}
SELECT categoryName, sum(boughtInLastMonth)::BIGINT AS total_units FROM cleaned GROUP BY ALL
ORDER BY total_units DESC NULLS LAST, categoryName ASC NULLS LAST"""
POPULARITY_VS_PRICE_DIFF = f"""WITH {CLEANED}
SELECT categoryName, avg(popularity_score) AS avg_popularity, avg(price_diff) AS avg_price_diff,
       count(*) AS product_count
FROM cleaned GROUP BY ALL ORDER BY avg_popularity DESC NULLS LAST, categoryName ASC NULLS LAST"""
AVG_PRICE_BY_CATEGORY = f"""WITH {CLEANED}
SELECT categoryName, avg(price) AS avg_price FROM cleaned GROUP BY ALL
ORDER BY avg_price DESC NULLS LAST, categoryName ASC NULLS LAST"""
TOP_REVIEWED_PRODUCTS = f"""WITH {CLEANED}
SELECT row_number() OVER (ORDER BY reviews DESC, asin ASC NULLS LAST)::INT AS rank, asin, title, reviews
FROM cleaned ORDER BY reviews DESC, asin ASC NULLS LAST LIMIT 10"""
CATEGORY_SCORECARD = f"""WITH {CLEANED}
SELECT categoryName, count(*) AS product_count, avg(stars) AS avg_rating, avg(price) AS avg_price,
       count(*) FILTER (WHERE isBestSeller = 1) AS bestseller_count,
       sum(boughtInLastMonth)::BIGINT AS total_units, sum(reviews)::BIGINT AS total_reviews,
       avg(popularity_score) AS avg_popularity, avg(price_diff) AS avg_price_diff
FROM cleaned GROUP BY ALL"""
SEGMENT_BY_CATEGORY = f"""WITH {CLEANED}
SELECT categoryName, {_SEGMENT} AS price_segment, count(*) AS product_count FROM cleaned GROUP BY ALL"""
BESTSELLER_RATE_BY_SEGMENT = f"""WITH {CLEANED}
SELECT {_SEGMENT} AS price_segment, count(*) AS product_count, count(isBestSeller) AS flagged,
       count(*) FILTER (WHERE isBestSeller = 1) AS bestseller_count,
       CASE WHEN count(isBestSeller) > 0 THEN (count(*) FILTER (WHERE isBestSeller = 1)) / count(isBestSeller) END
         AS bestseller_rate
FROM cleaned GROUP BY ALL"""
DISCOUNT_BY_CATEGORY = f"""WITH {CLEANED}
SELECT categoryName, avg(discount_percent) AS avg_discount_percent,
       count(*) FILTER (WHERE discount_percent > 0) AS discounted, count(*) AS product_count
FROM cleaned GROUP BY ALL"""
DASHBOARD_TABLES = f"""WITH {CLEANED}
SELECT categoryName, count(*) AS product_count, avg(stars) AS avg_rating,
       count(*) FILTER (WHERE isBestSeller = 1) AS bestseller_count, sum(boughtInLastMonth)::BIGINT AS total_units
FROM cleaned GROUP BY ALL"""

VALIDATE_LISTINGS = f"""WITH r AS (
  SELECT row_id, asin, title, categoryName, isBestSeller, {_nan_null('stars')} AS stars,
         {_nan_null('price')} AS price, {_nan_null('listPrice')} AS lp,
         min(row_id) OVER (PARTITION BY asin) AS first_row
  FROM listings),
rules AS (
  SELECT row_id, unnest([
    CASE WHEN asin IS NULL OR asin = '' THEN 'asin_missing' END,
    CASE WHEN asin <> '' AND NOT regexp_matches(asin, '^Z[0-9A-Z]{{9}}$') THEN 'asin_malformed' END,
    CASE WHEN asin IS NOT NULL AND row_id > first_row THEN 'duplicate_asin' END,
    CASE WHEN title IS NULL OR {_strip('title')} = '' THEN 'title_missing' END,
    CASE WHEN price IS NULL THEN 'price_missing' END,
    CASE WHEN price = 0 THEN 'price_zero' END,
    CASE WHEN price < 0 THEN 'price_negative' END,
    CASE WHEN stars IS NULL THEN 'stars_missing' END,
    CASE WHEN stars < 0 OR stars > 5 OR (stars > 0 AND stars < 1) THEN 'stars_out_of_range' END,
    CASE WHEN lp > 0 AND lp < price THEN 'list_below_price' END,
    CASE WHEN categoryName IS NULL OR {_strip('categoryName')} = '' THEN 'category_missing' END,
    CASE WHEN isBestSeller IS NULL THEN 'flag_missing' END]) AS rule
  FROM r)
SELECT row_id, rule FROM rules WHERE rule IS NOT NULL"""

DUPLICATE_ASINS = """SELECT asin, count(*) AS copies, min(row_id) AS first_row_id,
  count(DISTINCT (title, imgUrl, productURL, stars, reviews, price, listPrice, categoryName, isBestSeller,
                  boughtInLastMonth)) AS versions
FROM listings WHERE asin IS NOT NULL GROUP BY asin HAVING count(*) >= 2"""

CATEGORY_SPELLING_VARIANTS = f"""WITH n AS (
  SELECT categoryName AS raw, {_collapse('categoryName')} AS norm FROM listings WHERE categoryName IS NOT NULL),
per AS (SELECT norm, count(*) AS rows, count(DISTINCT raw) AS spellings FROM n GROUP BY norm)
SELECT norm AS categoryName, rows, spellings,
       count(*) OVER (PARTITION BY lower(norm)) AS case_variants
FROM per"""

PROFILE_LISTINGS = """SELECT column_name AS "column", type, rows, non_null, nan FROM (
  SELECT 'row_id' AS column_name, 'bigint' AS type, count(*) AS rows, count(row_id) AS non_null, 0 AS nan FROM listings
  UNION ALL SELECT 'asin', 'string', count(*), count(asin), 0 FROM listings
  UNION ALL SELECT 'title', 'string', count(*), count(title), 0 FROM listings
  UNION ALL SELECT 'imgUrl', 'string', count(*), count(imgUrl), 0 FROM listings
  UNION ALL SELECT 'productURL', 'string', count(*), count(productURL), 0 FROM listings
  UNION ALL SELECT 'stars', 'double', count(*), count(stars), count(*) FILTER (WHERE isnan(stars)) FROM listings
  UNION ALL SELECT 'reviews', 'bigint', count(*), count(reviews), 0 FROM listings
  UNION ALL SELECT 'price', 'double', count(*), count(price), count(*) FILTER (WHERE isnan(price)) FROM listings
  UNION ALL SELECT 'listPrice', 'double', count(*), count(listPrice), count(*) FILTER (WHERE isnan(listPrice)) FROM listings
  UNION ALL SELECT 'categoryName', 'string', count(*), count(categoryName), 0 FROM listings
  UNION ALL SELECT 'isBestSeller', 'boolean', count(*), count(isBestSeller), 0 FROM listings
  UNION ALL SELECT 'boughtInLastMonth', 'bigint', count(*), count(boughtInLastMonth), 0 FROM listings)"""

TOLERANT_CSV_LOAD = f"WITH {LOADED} SELECT * FROM loaded"
_VIEW = "file_name, line_no, asin, title, stars, reviews, price"
PREMIUM_PRODUCTS = f"WITH {LOADED} SELECT {_VIEW} FROM loaded WHERE price > 100"
TOP_RATED_PRODUCTS = f"WITH {LOADED} SELECT {_VIEW} FROM loaded WHERE stars >= 4.5 AND reviews >= 100"
BESTSELLER_PRODUCTS = f"WITH {LOADED} SELECT {_VIEW} FROM loaded WHERE isBestSeller"
AFFORDABLE_WELL_RATED = f"""WITH {LOADED}
SELECT file_name, line_no, categoryName, price FROM loaded WHERE stars >= 4.0 AND price < 50"""
PRICE_TIERS = f"""WITH {LOADED}
SELECT file_name, line_no, asin, price, 'budget' AS tier FROM loaded WHERE price < 20
UNION ALL SELECT file_name, line_no, asin, price, 'luxury' FROM loaded WHERE price > 200"""
TITLE_PRICE = f"WITH {LOADED} SELECT file_name, line_no, title, coalesce(price, 0.0) AS price FROM loaded"
DISCOUNT_AMOUNT = f"""WITH {LOADED}
SELECT file_name, line_no, asin, round(coalesce(listPrice, 0.0) - coalesce(price, 0.0), 2) AS discount FROM loaded"""
PREVIEW_PRODUCTS = f"""WITH {LOADED}
SELECT file_name, line_no, asin, title, price, categoryName FROM loaded ORDER BY file_name, line_no LIMIT 5"""
REVIEWS_BY_CATEGORY = f"""WITH {LOADED}
SELECT categoryName, sum(trunc(reviews))::BIGINT AS total_reviews FROM loaded
WHERE categoryName IS NOT NULL AND categoryName <> '' AND reviews IS NOT NULL
GROUP BY ALL ORDER BY total_reviews DESC, categoryName"""
TOP_CATEGORIES_BY_REVIEWS = f"""WITH {LOADED}, r AS (
  SELECT categoryName, sum(trunc(reviews))::BIGINT AS total_reviews FROM loaded
  WHERE categoryName IS NOT NULL AND categoryName <> '' AND reviews IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY total_reviews DESC, categoryName)::INT AS rank, categoryName, total_reviews
FROM r ORDER BY rank LIMIT 8"""
PRODUCTS_PER_CATEGORY = f"""WITH {LOADED}
SELECT categoryName, count(*) AS product_count FROM loaded WHERE categoryName IS NOT NULL
GROUP BY ALL ORDER BY product_count DESC, categoryName"""
TOP_CATEGORIES_BY_COUNT = f"""WITH {LOADED}, r AS (
  SELECT categoryName, count(*) AS product_count FROM loaded WHERE categoryName IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY product_count DESC, categoryName)::INT AS rank, categoryName, product_count
FROM r ORDER BY rank LIMIT 8"""
PRICES_BY_CATEGORY = f"""WITH {LOADED}
SELECT categoryName, list_sort(list(round(price, 2))) AS prices FROM loaded
WHERE categoryName IS NOT NULL AND categoryName <> '' AND price IS NOT NULL GROUP BY ALL"""
LOWEST_PRICES_BY_CATEGORY = f"""WITH {LOADED}, p AS (
  SELECT categoryName, list_sort(list(round(price, 2))) AS prices FROM loaded
  WHERE categoryName IS NOT NULL AND categoryName <> '' AND price IS NOT NULL GROUP BY ALL)
SELECT categoryName, prices[1:5] AS lowest, len(prices) > 5 AS has_more FROM p"""
DISTINCT_CATEGORIES = f"""WITH {LOADED}
SELECT DISTINCT categoryName FROM loaded ORDER BY categoryName ASC NULLS LAST"""
_WORDS = f"""words AS (
  SELECT file_name, line_no, unnest(regexp_extract_all(lower(title), '[^\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]+')) AS word
  FROM loaded)"""
CATALOG_COUNTS = f"""WITH {LOADED}, {_WORDS}
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE price > 100) AS premium,
  count(*) FILTER (WHERE stars >= 4.5 AND reviews >= 100) AS top_rated,
  count(*) FILTER (WHERE isBestSeller) AS bestsellers,
  count(*) FILTER (WHERE stars >= 4.0 AND price < 50) AS affordable_rated,
  count(*) FILTER (WHERE price < 20) AS budget,
  count(*) FILTER (WHERE price > 200) AS luxury,
  count(*) FILTER (WHERE price < 20 OR price > 200) AS tiers_total,
  (SELECT count(*) FROM words) AS total_words,
  (SELECT count(*) FROM (SELECT DISTINCT categoryName FROM loaded)) AS distinct_categories
FROM loaded"""
WORD_FREQUENCY = f"""WITH {LOADED}, {_WORDS}
SELECT word, count(*) AS count FROM words GROUP BY word ORDER BY count DESC, word"""
TOP_TITLE_WORDS = f"""WITH {LOADED}, {_WORDS}, c AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS rank, word, count FROM c ORDER BY rank LIMIT 10"""
TITLE_TOKENS = f"""WITH {LOADED}
SELECT file_name, line_no, (generate_subscripts(w, 1))::INT AS position, unnest(w) AS word
FROM (SELECT file_name, line_no, regexp_extract_all(lower(title), '[^\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]+') AS w FROM loaded)"""

_LINE_DEMAND = f"""{PARSED_LINES.replace('parsed AS', 'stripped_parsed AS').replace('FROM listing_lines', 'FROM (SELECT file_name, line_no, ' + _strip('line') + ' AS line FROM listing_lines)')},
pairs AS (
  SELECT {_strip('fields[7]')} AS category, {_strip('fields[9]')} AS purchases FROM stripped_parsed
  WHERE line <> '' AND fields[1] <> 'asin' AND len(fields) >= 9),
counted AS (
  SELECT category, trunc({_lenient('purchases')})::BIGINT AS units FROM pairs
  WHERE category <> '' AND purchases <> '' AND {_lenient('purchases')} IS NOT NULL)"""
DEMAND_FROM_LINES = f"WITH {_LINE_DEMAND} SELECT category, sum(units)::BIGINT AS total FROM counted GROUP BY category"
DEMAND_RECONCILIATION = f"""WITH {_LINE_DEMAND}, {LOADED},
l AS (SELECT category, sum(units)::BIGINT AS line_total FROM counted GROUP BY category),
d AS (SELECT categoryName AS category, sum(trunc(boughtInLastMonth))::BIGINT AS loaded_total FROM loaded
      WHERE categoryName IS NOT NULL AND categoryName <> '' AND boughtInLastMonth IS NOT NULL GROUP BY ALL)
SELECT coalesce(l.category, d.category) AS category, line_total, loaded_total, line_total - loaded_total AS difference
FROM l FULL OUTER JOIN d ON l.category = d.category"""

_CHECKED = ["stars", "reviews", "price", "listPrice", "boughtInLastMonth"]


def _bad_number(i: int) -> str:
    t = _strip(f"fields[{i}]")
    return f"({t} <> '' AND {_lenient(f'fields[{i}]')} IS NULL)"


QUARANTINE_BAD_LINES = f"""WITH {PARSED_LINES}, r AS (
  SELECT file_name, line_no, line, CASE
    WHEN regexp_replace(line, '{_WS}+', '', 'g') = '' THEN 'empty'
    WHEN fields[1] = 'asin' THEN 'header'
    WHEN len(list_filter(raw_fields, lambda f: regexp_matches(f, '^"(?:[^"]|"")*$'))) > 0 THEN 'open_quote'
    WHEN len(fields) <> 12 THEN 'field_count'
    WHEN {' OR '.join(_bad_number(_HEADER.index(n) + 1) for n in _CHECKED)} THEN 'bad_number'
    WHEN lower({_strip('fields[8]')}) NOT IN ('', '0', '1', 'true', 'false') THEN 'bad_flag'
  END AS reason FROM parsed)
SELECT file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL"""

_VALID_EVENTS = """ev AS (SELECT DISTINCT * FROM listing_updates WHERE asin IS NOT NULL AND changed_at IS NOT NULL)"""
FEED_COMPACTION = f"""WITH {_VALID_EVENTS}
SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY asin ORDER BY changed_at DESC, update_id DESC) = 1"""
LATE_UPDATES = f"""WITH {_VALID_EVENTS}
SELECT e.update_id, e.asin, e.changed_at, e.received_at,
       (epoch_us(e.received_at) - epoch_us(e.changed_at)) / 1e6 AS delay_seconds
FROM ev e WHERE EXISTS (SELECT 1 FROM ev f WHERE f.asin = e.asin AND f.received_at < e.received_at
                        AND f.changed_at > e.changed_at)"""

_PAYLOAD = f"""asin, {_strip('title')} AS title, coalesce({_nan_null('stars')}, (SELECT m FROM mean_stars)) AS stars,
         coalesce(reviews, 0)::BIGINT AS reviews, {_nan_null('price')} AS price,
         coalesce(CASE WHEN {_nan_null('listPrice')} = 0 THEN NULL ELSE {_nan_null('listPrice')} END, {_nan_null('price')}) AS listPrice,
         {_collapse('categoryName')} AS categoryName, isBestSeller::INT AS isBestSeller,
         boughtInLastMonth::BIGINT AS boughtInLastMonth"""
_MEASURES = """CASE WHEN listPrice <> 0 THEN (listPrice - price) / listPrice * 100 END AS discount_percent,
         reviews * stars AS popularity_score, listPrice - price AS price_diff"""
_UPSERT = f"""{CLEANED}, {_VALID_EVENTS},
win AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY asin ORDER BY changed_at DESC, update_id DESC) = 1),
up AS (
  SELECT {_PAYLOAD}
  FROM win WHERE op = 'upsert'),
upc AS (
  SELECT *, {_MEASURES} FROM up),
merged AS (
  SELECT * FROM cleaned WHERE asin IS NULL OR asin NOT IN (SELECT asin FROM win)
  UNION ALL SELECT * FROM upc)"""
CATALOG_UPSERT = f"WITH {_UPSERT} SELECT * FROM merged"

CATALOG_HISTORY = f"""WITH {_UPSERT},
steps AS (
  SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY asin, changed_at ORDER BY update_id DESC) = 1),
states AS (
  SELECT *, NULL::TIMESTAMPTZ AS valid_from, true AS lives FROM cleaned
  UNION ALL
  SELECT * EXCLUDE (changed_at, op), {_MEASURES}, changed_at, op = 'upsert' FROM (SELECT {_PAYLOAD}, changed_at, op FROM steps)),
ended AS (SELECT *, lead(valid_from) OVER (PARTITION BY asin ORDER BY valid_from NULLS FIRST) AS valid_to FROM states)
SELECT * EXCLUDE (lives), valid_to IS NULL AS is_current FROM ended WHERE lives"""
_TEXTS = ["title", "categoryName"]
_NUMBERS = [
    "stars", "reviews", "price", "listPrice", "isBestSeller", "boughtInLastMonth",
    "discount_percent", "popularity_score", "price_diff",
]
CATALOG_VERSION_DIFF = f"""WITH {_UPSERT},
pairs AS (SELECT coalesce(o.asin, n.asin) AS asin, o, n,
  CASE WHEN o.asin IS NULL THEN 'inserted' WHEN n.asin IS NULL THEN 'deleted' ELSE 'updated' END AS change
  FROM (SELECT * FROM cleaned WHERE asin IS NOT NULL) o FULL JOIN (SELECT * FROM merged WHERE asin IS NOT NULL) n ON o.asin = n.asin)
""" + " UNION ALL ".join(
    [
        f"SELECT asin, '{c}' AS \"column\", change, o.{c} AS old_text, n.{c} AS new_text, NULL::DOUBLE AS old_number, "
        f"NULL::DOUBLE AS new_number FROM pairs WHERE o.{c} IS DISTINCT FROM n.{c}"
        for c in _TEXTS
    ]
    + [
        f"SELECT asin, '{c}', change, NULL, NULL, o.{c}::DOUBLE, n.{c}::DOUBLE FROM pairs WHERE o.{c} IS DISTINCT FROM n.{c} "
        f"AND coalesce(abs(o.{c} - n.{c}) > 1e-9 * greatest(abs(o.{c}), abs(n.{c})), true)"
        for c in _NUMBERS
    ]
)
STALE_LISTINGS = f"""WITH {_UPSERT}
SELECT asin, last_changed_at FROM (
  SELECT m.asin, (SELECT max(changed_at) FROM ev WHERE ev.asin = m.asin) AS last_changed_at FROM merged m WHERE m.asin IS NOT NULL)
WHERE last_changed_at IS NULL OR last_changed_at < TIMESTAMPTZ '2026-03-15 00:00:00+00'"""

BEST_VALUE_PRODUCTS = f"""WITH {CLEANED}, priced AS (SELECT * FROM cleaned WHERE price > 0)
SELECT asin, categoryName, title, price, stars, reviews FROM priced a WHERE NOT EXISTS (
  SELECT 1 FROM priced b WHERE a.categoryName IS NOT DISTINCT FROM b.categoryName
  AND b.price <= a.price AND b.stars >= a.stars AND b.reviews >= a.reviews
  AND (b.price < a.price OR b.stars > a.stars OR b.reviews > a.reviews))"""
BESTSELLER_TRENDS = f"""WITH latest AS (
  SELECT *, date_trunc('month', scraped_at)::DATE AS month FROM listing_scrapes WHERE asin IS NOT NULL AND scraped_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asin, date_trunc('month', scraped_at) ORDER BY scraped_at DESC, scrape_id DESC) = 1),
counts AS (
  SELECT month, {_collapse('categoryName')} AS categoryName, count(*) AS product_count,
         count(*) FILTER (WHERE isBestSeller) AS bestseller_count, avg(isBestSeller::INT) AS bestseller_rate
  FROM latest GROUP BY ALL)
SELECT c.*, c.bestseller_count - b.bestseller_count AS change FROM counts c
LEFT JOIN counts b ON b.month = (c.month - INTERVAL 1 MONTH)::DATE AND b.categoryName IS NOT DISTINCT FROM c.categoryName"""
PRICE_HISTORY = """WITH seen AS (
  SELECT * FROM listing_scrapes WHERE asin IS NOT NULL AND scraped_at IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  QUALIFY row_number() OVER (PARTITION BY asin, scraped_at ORDER BY scrape_id DESC) = 1),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY scraped_at) - row_number() OVER (PARTITION BY asin, price ORDER BY scraped_at) AS run
  FROM seen),
runs AS (
  SELECT asin, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, price, count(*) AS scrapes FROM placed GROUP BY asin, price, run)
SELECT *, price - lag(price) OVER (PARTITION BY asin ORDER BY first_seen) AS change FROM runs"""

_STATES = """states AS (
  SELECT *, date_trunc('month', scraped_at)::DATE AS month FROM listing_scrapes WHERE asin IS NOT NULL AND scraped_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asin, date_trunc('month', scraped_at) ORDER BY scraped_at DESC, scrape_id DESC) = 1)"""
_MONTH_PAIRS = "states b JOIN states a ON a.asin = b.asin AND a.month = (b.month - INTERVAL 1 MONTH)::DATE"
CATEGORY_PRICE_INDEX = f"""WITH {_STATES},
priced AS (SELECT month, {_collapse('categoryName')} AS categoryName FROM states WHERE price > 0 AND NOT isnan(price) GROUP BY ALL),
changes AS (
  SELECT b.month, {_collapse('b.categoryName')} AS categoryName, count(*) AS matched, exp(avg(ln(b.price / a.price))) AS change
  FROM {_MONTH_PAIRS} WHERE a.price > 0 AND b.price > 0 AND NOT isnan(a.price) AND NOT isnan(b.price) GROUP BY ALL)
SELECT p.month, p.categoryName, coalesce(c.matched, 0) AS matched, c.change,
       100 * (SELECT coalesce(product(d.change), 1) FROM changes d WHERE d.categoryName IS NOT DISTINCT FROM p.categoryName AND d.month <= p.month) AS price_index
FROM priced p LEFT JOIN changes c ON c.month = p.month AND c.categoryName IS NOT DISTINCT FROM p.categoryName"""
PRICE_ELASTICITY = f"""WITH {_STATES},
pairs AS (
  SELECT {_collapse('b.categoryName')} AS categoryName, ln(b.price / a.price) AS x, ln(b.boughtInLastMonth / a.boughtInLastMonth) AS y
  FROM {_MONTH_PAIRS} WHERE a.price > 0 AND b.price > 0 AND NOT isnan(a.price) AND NOT isnan(b.price)
  AND a.boughtInLastMonth > 0 AND b.boughtInLastMonth > 0)
SELECT categoryName, count(*) AS pairs, CASE WHEN min(x) < max(x) THEN round(regr_slope(y, x), 6) END AS elasticity FROM pairs GROUP BY ALL"""
DISCOUNT_CHECK = f"""WITH {CLEANED},
seen AS (
  SELECT * FROM listing_scrapes WHERE asin IS NOT NULL AND scraped_at IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  QUALIFY row_number() OVER (PARTITION BY asin, scraped_at ORDER BY scrape_id DESC) = 1)
SELECT asin, price, listPrice, discount_percent,
       (SELECT max(s.price) FROM seen s WHERE s.asin = c.asin) AS highest_price,
       (SELECT max(scraped_at) FROM seen s WHERE s.asin = c.asin AND s.price >= c.listPrice) AS last_charged
FROM cleaned c WHERE asin IS NOT NULL AND discount_percent > 0"""
_OBSERVED = ["title", "categoryName", "stars", "reviews", "price", "listPrice", "isBestSeller", "boughtInLastMonth"]
PRODUCT_MASTER = f"""WITH observed AS (
  SELECT asin, NULL AS op, 0 AS source, scraped_at AS seen_at, scrape_id AS id, NULL AS title, NULL::DOUBLE AS listPrice,
         categoryName, stars, reviews, price, isBestSeller, boughtInLastMonth FROM listing_scrapes WHERE scraped_at IS NOT NULL
  UNION ALL BY NAME
  SELECT asin, 1 AS source, row_id AS id, title, listPrice, categoryName, stars, reviews, price, isBestSeller, boughtInLastMonth FROM listings
  UNION ALL BY NAME
  SELECT asin, op, 2 AS source, changed_at AS seen_at, update_id AS id, title, listPrice, categoryName, stars, reviews, price,
         isBestSeller, boughtInLastMonth FROM listing_updates WHERE changed_at IS NOT NULL),
known AS (
  SELECT asin, op, row_number() OVER (PARTITION BY asin ORDER BY source, seen_at, id) AS place, nullif({_strip('title')}, '') AS title,
         nullif({_collapse('categoryName')}, '') AS categoryName, {_nan_null('stars')} AS stars, reviews,
         nullif({_nan_null('price')}, 0) AS price, {_nan_null('listPrice')} AS listPrice, isBestSeller, boughtInLastMonth
  FROM observed WHERE asin IS NOT NULL)
SELECT asin, {', '.join(f'arg_max({c}, place) FILTER ({c} IS NOT NULL) AS {c}' for c in _OBSERVED)}
FROM known GROUP BY asin HAVING arg_max(op, place) FILTER (op IS NOT NULL) IS DISTINCT FROM 'delete'"""


ML_DATASET = f"""WITH {LOADED}
SELECT file_name, line_no, asin, stars, reviews, price, listPrice, boughtInLastMonth,
       CASE WHEN listPrice > 0 THEN (listPrice - price) / listPrice * 100 ELSE 0.0 END AS discount_percent,
       CASE WHEN isBestSeller THEN 1.0 ELSE 0.0 END AS label
FROM loaded WHERE isBestSeller IS NOT NULL"""
ML_CLASS_BALANCE = f"""WITH ds AS ({ML_DATASET})
SELECT count(*) AS total, count(*) FILTER (WHERE label = 1.0) AS positives,
       count(*) FILTER (WHERE label = 0.0) AS negatives FROM ds"""
_SPLIT = "CASE WHEN asin IS NOT NULL AND ('0x' || left(md5('42:' || asin), 8))::UBIGINT % 100 < 80 THEN 'train' ELSE 'test' END"
ML_SPLIT = f"WITH ds AS ({ML_DATASET}) SELECT file_name, line_no, {_SPLIT} AS split FROM ds"
ML_IMPUTE_MEDIANS = f"""WITH ds AS ({ML_DATASET}), tr AS (SELECT * FROM ds WHERE {_SPLIT} = 'train')
SELECT * FROM (
  SELECT 'stars' AS feature, quantile_disc(stars, 0.5) AS median FROM tr
  UNION ALL SELECT 'reviews', quantile_disc(reviews, 0.5) FROM tr
  UNION ALL SELECT 'price', quantile_disc(price, 0.5) FROM tr
  UNION ALL SELECT 'boughtInLastMonth', quantile_disc(boughtInLastMonth, 0.5) FROM tr
  UNION ALL SELECT 'discount_percent', quantile_disc(discount_percent, 0.5) FROM tr)"""
_FEATURES = ["stars", "reviews", "price", "boughtInLastMonth", "discount_percent"]
_MEDIANS = ", ".join(f"quantile_disc({c}, 0.5) AS m_{c}" for c in _FEATURES)
_FILLED = ", ".join(f"coalesce({c}, (SELECT m_{c} FROM med)) AS {c}" for c in _FEATURES)
_MOMENTS = ", ".join(f"avg({c}) AS mean_{c}, stddev_samp({c}) AS std_{c}" for c in _FEATURES)
_TRAIN_STATS = f"""ds AS ({ML_DATASET}), tr AS (SELECT * FROM ds WHERE {_SPLIT} = 'train'),
med AS (SELECT {_MEDIANS} FROM tr),
mom AS (SELECT {_MOMENTS} FROM (SELECT {_FILLED} FROM tr))"""
ML_STANDARDIZED_FEATURES = f"""WITH {_TRAIN_STATS}
SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, mean_{c} AS mean, std_{c} AS std FROM mom" for c in _FEATURES
) + ")"
def _stat(name: str, table: str) -> str:
    return f"(SELECT {name} FROM {table})"


_SCALED = ", ".join(
    f"CASE WHEN coalesce({_stat('std_' + c, 'mom')}, 0) = 0 THEN 0.0 "
    f"ELSE (coalesce({c}, {_stat('m_' + c, 'med')}) - {_stat('mean_' + c, 'mom')}) / {_stat('std_' + c, 'mom')} END"
    for c in _FEATURES
)
ML_FEATURE_VECTORS = f"""WITH {_TRAIN_STATS}
SELECT file_name, line_no, [{_SCALED}] AS features, label FROM ds"""
AUC_OF_SCORE = f"""WITH ds AS ({ML_DATASET}),
g AS (SELECT coalesce(boughtInLastMonth, 0.0) AS score,
             count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
      FROM ds GROUP BY 1),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS neg_below FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM c"""
ACCURACY_F1_OF_RULE = f"""WITH ds AS ({ML_DATASET}),
s AS (SELECT label, CASE WHEN coalesce(boughtInLastMonth, 0.0) >= 1000 THEN 1.0 ELSE 0.0 END AS pred FROM ds),
c AS (SELECT count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
             count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn FROM s),
m AS (SELECT *, tp + fp + tn + fn AS total,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0 FROM c)
SELECT (tp + tn) / total AS accuracy,
  ((CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END) * (tp + fn)
   + (CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END) * (tn + fp)) / total AS f1
FROM m"""

VIOLATIONS_BY_RULE = f"""WITH v AS ({VALIDATE_LISTINGS})
SELECT rule, count(*) AS rows, count(*) / (SELECT count(*) FROM listings) AS share FROM v GROUP BY rule"""
PRICE_BAND_SHARE_BY_CATEGORY = f"""WITH {CLEANED}, p AS (
  SELECT categoryName, {_SEGMENT} AS price_segment, count(*) AS product_count FROM cleaned GROUP BY ALL)
SELECT categoryName, price_segment, product_count,
       product_count / sum(product_count) OVER (PARTITION BY categoryName) AS share
FROM p"""
EXPORT_FILE_HEALTH = f"""WITH q AS ({QUARANTINE_BAD_LINES}),
r AS (SELECT file_name, line_no, reason FROM q)
SELECT l.file_name, count(*) AS lines,
       count(*) FILTER (WHERE r.reason IS NULL OR r.reason NOT IN ('empty', 'header')) AS records,
       count(r.reason) AS quarantined
FROM listing_lines l LEFT JOIN r ON l.file_name = r.file_name AND l.line_no = r.line_no
GROUP BY l.file_name"""

DEMAND_CONCENTRATION = f"""WITH {CLEANED}, t AS (
  SELECT categoryName, coalesce(sum(boughtInLastMonth), 0)::BIGINT AS total_units FROM cleaned GROUP BY ALL)
SELECT row_number() OVER w::INT AS rank, categoryName, total_units,
       sum(total_units) OVER w AS cumulative_units,
       sum(total_units) OVER w / (SELECT sum(total_units) FROM t) AS cumulative_share
FROM t
WINDOW w AS (ORDER BY total_units DESC, categoryName ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

_DRIFT_FEATURES = ["stars", "reviews", "price", "boughtInLastMonth", "discount_percent"]
_DRIFT_SIDES = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {f}::DOUBLE AS v, side FROM both_sides WHERE {f} IS NOT NULL" for f in _DRIFT_FEATURES
)
FEATURE_DRIFT = f"""WITH both_sides AS (
  SELECT {', '.join(_DRIFT_FEATURES)}, 0 AS side FROM ({ML_DATASET}) WHERE {_SPLIT} = 'train'
  UNION ALL SELECT {', '.join(_DRIFT_FEATURES)}, 1 FROM ({CATALOG_UPSERT})),
vals AS ({_DRIFT_SIDES}),
n AS (
  SELECT feature, count(*) FILTER (side = 0) AS n0, count(*) FILTER (side = 1) AS n1, avg(v) FILTER (side = 0) AS m0,
         avg(v) FILTER (side = 1) AS m1 FROM vals GROUP BY feature),
shares AS (
  SELECT feature, count(*) FILTER (side = 0) OVER w / n0 - count(*) FILTER (side = 1) OVER w / n1 AS gap
  FROM vals JOIN n USING (feature) WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT feature, n0 AS training_values, n1 AS catalog_values, m0 AS training_mean, m1 AS catalog_mean, max(abs(gap)) AS drift
FROM shares JOIN n USING (feature) GROUP BY ALL"""

REFERENCE_SQL = {
    "clean_products": CLEAN_PRODUCTS,
    "avg_rating_by_category": AVG_RATING_BY_CATEGORY,
    "price_distribution": PRICE_DISTRIBUTION,
    "bestsellers_by_category": BESTSELLERS_BY_CATEGORY,
    "demand_by_category": DEMAND_BY_CATEGORY,
    "popularity_vs_price_diff": POPULARITY_VS_PRICE_DIFF,
    "avg_price_by_category": AVG_PRICE_BY_CATEGORY,
    "top_reviewed_products": TOP_REVIEWED_PRODUCTS,
    "category_scorecard": CATEGORY_SCORECARD,
    "segment_by_category": SEGMENT_BY_CATEGORY,
    "bestseller_rate_by_segment": BESTSELLER_RATE_BY_SEGMENT,
    "discount_by_category": DISCOUNT_BY_CATEGORY,
    "dashboard_tables": DASHBOARD_TABLES,
    "validate_listings": VALIDATE_LISTINGS,
    "duplicate_asins": DUPLICATE_ASINS,
    "category_spelling_variants": CATEGORY_SPELLING_VARIANTS,
    "profile_listings": PROFILE_LISTINGS,
    "export_cleaned_csv": EXPORT_CLEANED_CSV,
    "tolerant_csv_load": TOLERANT_CSV_LOAD,
    "premium_products": PREMIUM_PRODUCTS,
    "top_rated_products": TOP_RATED_PRODUCTS,
    "bestseller_products": BESTSELLER_PRODUCTS,
    "affordable_well_rated": AFFORDABLE_WELL_RATED,
    "price_tiers": PRICE_TIERS,
    "title_price": TITLE_PRICE,
    "discount_amount": DISCOUNT_AMOUNT,
    "preview_products": PREVIEW_PRODUCTS,
    "reviews_by_category": REVIEWS_BY_CATEGORY,
    "top_categories_by_reviews": TOP_CATEGORIES_BY_REVIEWS,
    "products_per_category": PRODUCTS_PER_CATEGORY,
    "top_categories_by_count": TOP_CATEGORIES_BY_COUNT,
    "prices_by_category": PRICES_BY_CATEGORY,
    "lowest_prices_by_category": LOWEST_PRICES_BY_CATEGORY,
    "distinct_categories": DISTINCT_CATEGORIES,
    "catalog_counts": CATALOG_COUNTS,
    "title_tokens": TITLE_TOKENS,
    "word_frequency": WORD_FREQUENCY,
    "top_title_words": TOP_TITLE_WORDS,
    "demand_from_lines": DEMAND_FROM_LINES,
    "demand_reconciliation": DEMAND_RECONCILIATION,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES,
    "catalog_upsert_stream": CATALOG_UPSERT,
    "tolerant_csv_load_stream": TOLERANT_CSV_LOAD,
    "demand_from_lines_stream": DEMAND_FROM_LINES,
    "ml_dataset": ML_DATASET,
    "ml_class_balance": ML_CLASS_BALANCE,
    "ml_split": ML_SPLIT,
    "ml_impute_medians": ML_IMPUTE_MEDIANS,
    "ml_standardized_features": ML_STANDARDIZED_FEATURES,
    "ml_feature_vectors": ML_FEATURE_VECTORS,
    "auc_of_score": AUC_OF_SCORE,
    "accuracy_f1_of_rule": ACCURACY_F1_OF_RULE,
    "violations_by_rule": VIOLATIONS_BY_RULE,
    "price_band_share_by_category": PRICE_BAND_SHARE_BY_CATEGORY,
    "export_file_health": EXPORT_FILE_HEALTH,
    "demand_concentration": DEMAND_CONCENTRATION,
    "best_value_products": BEST_VALUE_PRODUCTS,
    "bestseller_trends": BESTSELLER_TRENDS,
    "price_history": PRICE_HISTORY,
    "feature_drift": FEATURE_DRIFT,
}
