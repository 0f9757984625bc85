"""Reference SQL (DuckDB dialect) stating what several jobs return.

The tables are registered as views under their own names. Tests run these
statements and compare them with the Spark jobs. DuckDB's regular
expressions are RE2, whose ``\\b`` is the ASCII word boundary the catalogue
filter defines.
"""

# Staged rows, the valid history and the newest valid row per product.
CLEANED_CTES = r"""
WITH staged AS (
  SELECT md5(coalesce(product_name, '') || coalesce(source, '')) AS product_id,
         regexp_replace(product_name,
           '^[\pZ\t\n\x0B\f\r\x{85}\x{1C}-\x{1F}\x{FEFF}]+|[\pZ\t\n\x0B\f\r\x{85}\x{1C}-\x{1F}\x{FEFF}]+$',
           '', 'g') AS name,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         CASE WHEN isnan(old_price) THEN NULL ELSE old_price END AS old_price,
         CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS discount_pct,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         coalesce(currency, 'MAD') AS currency,
         coalesce(category, '') AS category,
         source, scraped_at, image_url, url
  FROM price_observations
),
history AS (
  SELECT * FROM staged WHERE price > 0 AND name IS NOT NULL AND product_id IS NOT NULL
),
cleaned AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
      scraped_at DESC NULLS LAST, url ASC NULLS LAST, price ASC NULLS LAST,
      old_price ASC NULLS LAST, discount_pct ASC NULLS LAST, rating ASC NULLS LAST,
      image_url ASC NULLS LAST, category ASC NULLS LAST, currency ASC NULLS LAST) AS rn
    FROM history) WHERE rn = 1
)
"""

# Term patterns from the rules table and the catalogue conditions over one input.
def catalog_ctes(base: str, prefix: str = "") -> str:
    """CTEs ``{prefix}vc``, ``{prefix}catalog`` and ``{prefix}catalog_strict`` over ``base``."""
    return r""",
{p}pat AS (
  SELECT
    (SELECT string_agg(term, '|' ORDER BY position) FROM catalog_rules WHERE list_name = 'start_terms') AS start_p,
    (SELECT string_agg(term, '|' ORDER BY position) FROM catalog_rules WHERE list_name = 'bounded_terms') AS bounded_p,
    (SELECT string_agg(term, '|' ORDER BY position) FROM catalog_rules WHERE list_name = 'unbounded_terms') AS unbounded_p,
    (SELECT string_agg(term, '|' ORDER BY position) FROM catalog_rules WHERE list_name = 'api_substrings') AS api_p
),
{p}vc AS (
  SELECT c.*,
    CASE
      WHEN contains(lower(name), 'tv') OR contains(lower(name), 'téléviseur') OR contains(lower(name), 'televiseur') THEN 'TVs'
      WHEN contains(lower(name), 'tablet') OR contains(lower(name), 'ipad') OR contains(lower(name), 'tab ') THEN 'Tablets'
      WHEN lower(category) = 'telephones & smartphones' THEN 'Smartphones'
      WHEN lower(category) = 'informatique' THEN 'Informatique'
      WHEN lower(category) = 'electromenager' THEN 'Electromenager'
      ELSE 'Other' END AS virtual_category
  FROM {base} c
),
{p}flags AS (
  SELECT v.*,
    (price > 100 AND price < 150000) AS a,
    (category IN ('Informatique', 'Telephones & Smartphones', 'Electromenager')) AS b,
    (contains(lower(name), 'tv') OR contains(lower(name), 'tablet') OR contains(lower(name), 'ipad')) AS c,
    (NOT regexp_matches(lower(name), '(?i)^(?:' || start_p || ')\b')
     AND NOT regexp_matches(lower(name), '(?i)\b(?:' || bounded_p || ')\b')
     AND NOT regexp_matches(lower(name), '(?i)(?:' || unbounded_p || ')')
     AND length(name) < 300
     AND (source <> 'bazar.example' OR price BETWEEN 250 AND 50000)
     AND NOT regexp_matches(lower(name), '(?i)(?:' || api_p || ')')) AS d
  FROM {p}vc v, {p}pat
),
{p}catalog AS (
  SELECT * EXCLUDE (a, b, c, d) FROM {p}flags
  WHERE coalesce((a AND b) OR (c AND d), false) AND virtual_category <> 'Other'
),
{p}catalog_strict AS (
  SELECT * EXCLUDE (a, b, c, d) FROM {p}flags
  WHERE coalesce(a AND (b OR c) AND d, false) AND virtual_category <> 'Other'
)
""".replace("{p}", prefix).replace("{base}", base)


CATALOG_CTES = CLEANED_CTES + catalog_ctes("cleaned")
HISTORY_CATALOG_CTES = CLEANED_CTES + catalog_ctes("history", "h_")

STAGED_ROWS = CLEANED_CTES + "SELECT * FROM staged"
VALID_HISTORY = CLEANED_CTES + "SELECT * FROM history"
LATEST_PER_PRODUCT = CLEANED_CTES + "SELECT * FROM cleaned"
DISPLAY_CATEGORIES = CATALOG_CTES + "SELECT product_id, name, category, source, virtual_category FROM vc"
CATALOG_AS_SERVED = CATALOG_CTES + "SELECT * FROM catalog"
CATALOG_STRICT = CATALOG_CTES + "SELECT * FROM catalog_strict"
FLAT_EXTRACT = CATALOG_CTES + """
SELECT product_id, name, source, virtual_category AS category, price, discount_pct, rating FROM catalog"""
HEADLINE_FIGURES = CATALOG_CTES + """
SELECT coalesce(round(avg(price), 2), 0) AS avg_price,
       coalesce(round(avg(discount_pct), 2), 0) AS avg_discount,
       count(DISTINCT name) AS total_products, count(DISTINCT source) AS total_sources
FROM catalog"""
CATEGORY_COUNTS = CATALOG_CTES + """
SELECT virtual_category AS category, count(DISTINCT name) AS count, avg(price) AS avg_price
FROM catalog GROUP BY 1 ORDER BY count DESC, category"""
SOURCE_CATEGORY_SUMMARY = CLEANED_CTES + """
SELECT source, category, count(*) AS total_products,
       round(avg(price), 2) AS avg_price, round(min(price), 2) AS min_price,
       round(max(price), 2) AS max_price, round(avg(discount_pct), 2) AS avg_discount,
       round(avg(rating), 2) AS avg_rating, CAST(timezone('UTC', max(scraped_at)) AS DATE) AS last_scraped_date
FROM cleaned GROUP BY source, category"""
VOLATILITY_BY_GROUP = CLEANED_CTES + """
SELECT source, category, round(stddev_samp(price), 2) AS price_stddev,
       round(avg(price), 2) AS mean_price,
       round(CASE WHEN avg(price) = 0 THEN NULL ELSE stddev_samp(price) / avg(price) END, 4) AS volatility_index,
       max(price) - min(price) AS price_range
FROM cleaned GROUP BY source, category"""
DAILY_TRENDS = CLEANED_CTES + """
SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS date, source, category, round(avg(price), 2) AS daily_avg_price
FROM cleaned GROUP BY 1, 2, 3"""
DAILY_HISTORY_TRENDS = CLEANED_CTES + """
SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS date, source, category, round(avg(price), 2) AS daily_avg_price,
       count(*) AS observations
FROM history WHERE scraped_at IS NOT NULL GROUP BY 1, 2, 3"""
COLLAPSED_OFFERS = CATALOG_CTES + """
SELECT name, source, min(price) AS price, min(old_price) AS old_price, max(discount_pct) AS discount_pct,
       max(rating) AS rating, max(scraped_at) AS scraped_at, min(currency) AS currency,
       min(virtual_category) AS category, min(image_url) AS image_url, min(url) AS url
FROM catalog GROUP BY name, source"""
LISTING_SHARES = CATALOG_CTES + """
SELECT source, count(*) AS listings, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM catalog GROUP BY source"""
DEEPEST_DISCOUNTS = CATALOG_CTES + """
SELECT CAST(row_number() OVER (ORDER BY discount_pct DESC, product_id) AS INTEGER) AS rank,
       product_id, name, source, price, old_price, discount_pct, image_url, url,
       virtual_category AS category
FROM catalog WHERE discount_pct > 0 ORDER BY discount_pct DESC, product_id LIMIT 10"""
DISCOUNT_ALERTS = CATALOG_CTES + """
SELECT CAST(row_number() OVER (ORDER BY discount_pct DESC, product_id) AS INTEGER) AS rank,
       product_id, name, source, price, old_price, discount_pct, image_url, url,
       virtual_category AS category, scraped_at
FROM catalog WHERE discount_pct >= 10 ORDER BY discount_pct DESC, product_id LIMIT 100"""
PRICE_SPREAD_BY_GROUP = CATALOG_CTES + """
SELECT source, virtual_category AS category, avg(price) AS mean, median(price) AS median,
       stddev_samp(price) AS std, count(*) AS count
FROM catalog WHERE source IS NOT NULL GROUP BY 1, 2"""
SOURCE_ROLLUP = CATALOG_CTES + """
SELECT source, count(*) AS count, avg(price) AS mean, median(price) AS median,
       stddev_samp(price) AS std, min(price) AS min, max(price) AS max,
       CASE WHEN avg(price) = 0 THEN NULL ELSE 100 * stddev_samp(price) / avg(price) END AS cv_pct
FROM catalog GROUP BY source"""
SOURCE_TRENDS = CATALOG_CTES + """
SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS date, source, avg(price) AS avg_price, count(*) AS volume
FROM catalog GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
COMPARISON_BY_GROUP = CLEANED_CTES + """
SELECT source, category, count(*) AS volume, round(avg(price), 2) AS avg_price,
       round(median(price), 2) AS median_price
FROM cleaned GROUP BY source, category"""
ANALYSIS_FEATURES = CLEANED_CTES + """
SELECT product_id, name, category, source, price, discount_pct, rating,
       CASE WHEN source = 'globalmart.example' THEN 1 ELSE 0 END::BIGINT AS is_amazon,
       CASE WHEN source = 'souk.example' THEN 1 ELSE 0 END::BIGINT AS is_jumia
FROM cleaned WHERE price IS NOT NULL AND discount_pct IS NOT NULL"""
FRESHNESS = CLEANED_CTES + """
SELECT count(*) AS total, count(DISTINCT source) AS sources, max(scraped_at) AS last_scraped FROM cleaned"""
DISCOUNT_COVERAGE = CLEANED_CTES + """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE discount_pct > 0) AS discounted_rows,
       max(discount_pct) AS max_discount, count(*) FILTER (WHERE old_price > price) AS old_above_price
FROM cleaned"""

PRICE_VELOCITY = HISTORY_CATALOG_CTES + """,
lagged AS (
  SELECT name, source, scraped_at, price,
         lag(price) OVER w AS prev_price, lag(scraped_at) OVER w AS prev_scraped_at
  FROM h_catalog WHERE scraped_at IS NOT NULL
  WINDOW w AS (PARTITION BY name, source ORDER BY scraped_at, url NULLS LAST, price NULLS LAST)
)
SELECT name, source, scraped_at, price, prev_price, prev_scraped_at,
       (epoch_us(scraped_at) - epoch_us(prev_scraped_at)) // 3600000000 AS hours_diff,
       price - prev_price AS price_diff,
       (price - prev_price) / ((epoch_us(scraped_at) - epoch_us(prev_scraped_at)) // 3600000000) AS velocity
FROM lagged
WHERE prev_scraped_at IS NOT NULL AND (epoch_us(scraped_at) - epoch_us(prev_scraped_at)) // 3600000000 >= 1"""
PRICE_CHANGE_ALERTS = CLEANED_CTES + """,
lagged AS (
  SELECT product_id, name, source, scraped_at, price,
         lag(price) OVER w AS previous_price, lag(scraped_at) OVER w AS previous_at
  FROM history WHERE scraped_at IS NOT NULL
  WINDOW w AS (PARTITION BY product_id ORDER BY scraped_at, url NULLS LAST, price NULLS LAST)
)
SELECT *, 100 * (price - previous_price) / previous_price AS change_pct FROM lagged
WHERE previous_at IS NOT NULL AND abs(100 * (price - previous_price) / previous_price) > 10"""

# Unicode white space, as a DuckDB (RE2) character class.
_WS = r"[\pZ\t\n\x0B\f\r\x{85}\x{1C}-\x{1F}\x{FEFF}]"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _first_non_empty(*cols: str) -> str:
    return "coalesce(" + ", ".join(f"CASE WHEN {_trim(c)} = '' THEN NULL ELSE {c} END" for c in cols) + ")"


VALUE_COUNTS_BY_CATEGORY = """
SELECT CAST(category AS VARCHAR) AS value, count(*) AS rows FROM price_observations GROUP BY 1"""
ROLLUP_COUNTS = CLEANED_CTES + """
SELECT CASE WHEN grouping(source, category) = 0 THEN 'pair'
            WHEN grouping(source, category) = 1 THEN 'source' ELSE 'total' END AS level,
       source, category, count(*) AS rows
FROM cleaned GROUP BY ROLLUP (source, category)"""
IMAGE_COVERAGE = CLEANED_CTES + f""",
flagged AS (SELECT source, coalesce({_trim('image_url')} <> '', false) AS has FROM cleaned)
SELECT CASE WHEN grouping(source) = 0 THEN 'source' ELSE 'total' END AS level, source,
       count(*) AS rows, count(*) FILTER (WHERE has) AS with_image,
       count(*) FILTER (WHERE NOT has) AS without_image,
       100.0 * count(*) FILTER (WHERE has) / count(*) AS pct_with
FROM flagged GROUP BY ROLLUP (source)"""
CATEGORY_AUDIT = CLEANED_CTES + """
SELECT category, count(*) AS rows,
       CASE WHEN category IN ('Informatique', 'Telephones & Smartphones', 'Electromenager') THEN 0
            ELSE count(*) END AS outside_whitelist,
       count(*) FILTER (WHERE contains(lower(name), 'tv') OR contains(lower(name), 'tablet')
                        OR contains(lower(name), 'ipad')) AS tv_or_tablet
FROM cleaned GROUP BY category"""
DISCOUNT_TIERS = CATALOG_CTES + """
SELECT product_id, discount_pct,
       CASE WHEN discount_pct >= 50 THEN 'high' WHEN discount_pct >= 30 THEN 'medium' ELSE 'low' END AS tier,
       old_price - price AS savings
FROM catalog"""
MODEL_READINESS = CATALOG_CTES + """
SELECT count(*) AS rows, count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE discount_pct IS NULL) AS null_discount,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE scraped_at IS NULL) AS null_scraped_at,
       count(*) FILTER (WHERE price IS NOT NULL AND discount_pct IS NOT NULL AND rating IS NOT NULL
                        AND scraped_at IS NOT NULL) AS complete_rows,
       count(*) FILTER (WHERE price IS NOT NULL AND discount_pct IS NOT NULL AND rating IS NOT NULL
                        AND scraped_at IS NOT NULL) >= 10 AS enough
FROM catalog"""
LEAKS_PER_WORD = CATALOG_CTES + """
SELECT w.term AS word, (SELECT count(*) FROM catalog) AS surviving_rows,
       (SELECT count(*) FROM catalog c WHERE contains(lower(c.name), w.term)) AS leaks
FROM catalog_rules w WHERE w.list_name = 'listing_junk'"""
KEYWORD_SAMPLES = CLEANED_CTES + """,
hits AS (
  SELECT w.term AS word, c.product_id, c.name, c.source,
         row_number() OVER (PARTITION BY w.term ORDER BY c.product_id) AS rn
  FROM catalog_rules w JOIN cleaned c ON contains(lower(c.name), w.term)
  WHERE w.list_name = 'unbounded_terms'
)
SELECT word, product_id, name, source FROM hits WHERE rn <= 5"""
SEARCH_NEXON_256 = CATALOG_CTES + """
SELECT product_id, name, source, virtual_category, price FROM catalog
WHERE (regexp_matches(lower(name), '\\bnexon\\b') OR regexp_matches(lower(virtual_category), '\\bnexon\\b'))
  AND (regexp_matches(lower(name), '\\b256\\b') OR regexp_matches(lower(virtual_category), '\\b256\\b'))"""
DISTINCT_PRODUCT_COUNTS = CATALOG_CTES + """
SELECT 'all' AS grouping, CAST(NULL AS VARCHAR) AS group_value,
       (SELECT count(*) FROM (SELECT DISTINCT name, source FROM catalog)) AS products
UNION ALL
SELECT 'source', source, count(DISTINCT name) FROM catalog GROUP BY source
UNION ALL
SELECT 'category', virtual_category, count(DISTINCT name) FROM catalog GROUP BY virtual_category"""
SOURCE_RESIDUALS = CATALOG_CTES + """
SELECT product_id, source, price, price - avg(price) OVER (PARTITION BY source) AS residual FROM catalog"""
PRICE_MATRIX = CATALOG_CTES + """,
cats AS (SELECT DISTINCT virtual_category AS category FROM catalog),
srcs AS (SELECT source FROM retailers),
means AS (SELECT virtual_category AS category, source, avg(price) AS m FROM catalog GROUP BY 1, 2)
SELECT c.category, s.source, CAST(coalesce(round(m.m), 0) AS BIGINT) AS mean_price
FROM cats c CROSS JOIN srcs s LEFT JOIN means m ON m.category = c.category AND m.source = s.source"""
RETAILER_COMPARISON = CLEANED_CTES + """,
per_price AS (SELECT source, category, price, count(*) AS volume FROM cleaned GROUP BY 1, 2, 3),
med AS (SELECT source, category, round(median(price), 2) AS median_price FROM per_price GROUP BY 1, 2)
SELECT p.source, p.category, p.price, p.volume, round(p.price, 2) AS avg_price, m.median_price
FROM per_price p JOIN med m ON p.source IS NOT DISTINCT FROM m.source AND p.category = m.category"""
RULE_DIFF = CLEANED_CTES + """,
pat AS (
  SELECT (SELECT string_agg(term, '|') FROM catalog_rules WHERE list_name = 'bounded_terms') AS b,
         (SELECT string_agg(term, '|') FROM catalog_rules WHERE list_name = 'unbounded_terms') AS u
)
SELECT DISTINCT name FROM cleaned, pat
WHERE name IS NOT NULL
  AND (regexp_matches(lower(name), '(?:' || b || ')') OR regexp_matches(lower(name), '(?:' || u || ')'))
  AND NOT (regexp_matches(lower(name), '\\b(?:' || b || ')\\b') OR regexp_matches(lower(name), '(?:' || u || ')'))"""
CATEGORY_FROM_URL = """
SELECT feed_file, record_no, url,
  CASE WHEN (SELECT bool_or(contains(lower(coalesce(f.url, '')), term)) FROM catalog_rules WHERE list_name = 'url_computing') THEN 'Informatique'
       WHEN (SELECT bool_or(contains(lower(coalesce(f.url, '')), term)) FROM catalog_rules WHERE list_name = 'url_phone') THEN 'Telephones & Smartphones'
       WHEN (SELECT bool_or(contains(lower(coalesce(f.url, '')), term)) FROM catalog_rules WHERE list_name = 'url_appliance') THEN 'Electromenager'
  END AS url_category
FROM listing_feed f"""
JUNK_FLAGS = f"""
WITH t AS (SELECT feed_file, record_no, url,
                  coalesce({_first_non_empty('product_name', 'name', 'title')}, 'Unknown') AS title
           FROM listing_feed)
SELECT feed_file, record_no, title,
  coalesce((SELECT bool_or(contains(lower(coalesce(t.url, '')), term)) FROM catalog_rules WHERE list_name = 'url_sections'), false)
  OR coalesce((SELECT bool_or(contains(lower(t.title), term)) FROM catalog_rules WHERE list_name = 'listing_junk'), false)
  AS is_junk
FROM t"""
IMAGE_LOOKUP = f"""
WITH r AS (
  SELECT substr({_trim('product_name')}, 1, 500) AS product_name, substr(image_url, 1, 500) AS image_url,
         row_number() OVER (PARTITION BY substr({_trim('product_name')}, 1, 500)
                            ORDER BY captured_at DESC, ref_file DESC, record_no DESC) AS rn
  FROM image_refs
  WHERE coalesce({_trim('product_name')}, '') <> '' AND coalesce({_trim('image_url')}, '') <> ''
)
SELECT product_name, image_url FROM r WHERE rn = 1"""
JOIN_IMAGES = CLEANED_CTES + """
SELECT c.product_id, c.name, r.image_url AS ref_image_url
FROM cleaned c LEFT JOIN image_refs r ON c.name = r.product_name"""
MATCHED_NAMES = CLEANED_CTES + f"""
SELECT DISTINCT c.name FROM cleaned c
WHERE c.name IS NOT NULL AND EXISTS (
  SELECT 1 FROM image_refs r
  WHERE coalesce({_trim('r.image_url')}, '') <> ''
    AND substr({_trim('r.product_name')}, 1, 300) = substr({_trim('c.name')}, 1, 300))"""
BROWSE_FIRST_PAGE = CATALOG_CTES + """,
collapsed AS (
  SELECT name, source, min(price) AS price, min(old_price) AS old_price, max(discount_pct) AS discount_pct,
         max(rating) AS rating, min(currency) AS currency, min(virtual_category) AS category,
         min(image_url) AS image_url, min(url) AS url, max(scraped_at) AS scraped_at
  FROM catalog GROUP BY name, source
),
ranked AS (
  SELECT row_number() OVER (ORDER BY scraped_at DESC NULLS LAST, name NULLS LAST, source NULLS LAST) AS rank, *
  FROM collapsed
)
SELECT rank, name, source, price, old_price, discount_pct, rating, currency, category, image_url, url, scraped_at,
       (SELECT count(*) FROM collapsed) AS total,
       CAST(ceil((SELECT count(*) FROM collapsed) / 50.0) AS BIGINT) AS total_pages
FROM ranked WHERE rank <= 50"""

ALL = {
    "stage_prices": STAGED_ROWS,
    "price_history": VALID_HISTORY,
    "latest_prices": LATEST_PER_PRODUCT,
    "virtual_categories": DISPLAY_CATEGORIES,
    "catalog_as_served": CATALOG_AS_SERVED,
    "catalog_strict": CATALOG_STRICT,
    "full_data": FLAT_EXTRACT,
    "market_stats": HEADLINE_FIGURES,
    "by_category": CATEGORY_COUNTS,
    "source_category_summary": SOURCE_CATEGORY_SUMMARY,
    "volatility": VOLATILITY_BY_GROUP,
    "daily_price_trends": DAILY_TRENDS,
    "daily_history_trends": DAILY_HISTORY_TRENDS,
    "collapse_offers": COLLAPSED_OFFERS,
    "market_share": LISTING_SHARES,
    "top_discounts": DEEPEST_DISCOUNTS,
    "discount_alerts": DISCOUNT_ALERTS,
    "descriptive": PRICE_SPREAD_BY_GROUP,
    "source_rollup": SOURCE_ROLLUP,
    "source_trends": SOURCE_TRENDS,
    "retailer_comparison_by_group": COMPARISON_BY_GROUP,
    "analysis_features": ANALYSIS_FEATURES,
    "freshness": FRESHNESS,
    "discount_coverage": DISCOUNT_COVERAGE,
    "distinct_values": VALUE_COUNTS_BY_CATEGORY,
    "value_counts": ROLLUP_COUNTS,
    "image_coverage": IMAGE_COVERAGE,
    "category_audit": CATEGORY_AUDIT,
    "discount_tiers": DISCOUNT_TIERS,
    "model_readiness": MODEL_READINESS,
    "leak_check": LEAKS_PER_WORD,
    "keyword_samples": KEYWORD_SAMPLES,
    "search_catalog": SEARCH_NEXON_256,
    "distinct_product_counts": DISTINCT_PRODUCT_COUNTS,
    "source_residuals": SOURCE_RESIDUALS,
    "price_matrix": PRICE_MATRIX,
    "retailer_comparison": RETAILER_COMPARISON,
    "rule_diff": RULE_DIFF,
    "build_image_lookup": IMAGE_LOOKUP,
    "join_images": JOIN_IMAGES,
    "matched_names": MATCHED_NAMES,
    "browse_products": BROWSE_FIRST_PAGE,
}
