"""Reference SQL (DuckDB dialect) stating what the SQL-expressible jobs return.

Each entry of :data:`REFERENCE_SQL` is one statement over the source tables
registered as views under their table names. The tests run it in DuckDB and
compare the bag of rows with the Spark job's output. The statements are
written independently of the Spark code: arg_min/string_agg for first values,
DuckDB regular expressions (RE2) for the text rules, window functions for
ranks.
"""

from __future__ import annotations

# Unicode white space: tab, line feed, vertical tab, form feed, carriage
# return, next line, and every Unicode separator (spaces, line, paragraph).
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_SKU_TEXT = _strip("replace(sku_text, '''', '')")
_SKU = f"""CASE WHEN regexp_full_match({_SKU_TEXT}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
     AND TRY_CAST({_SKU_TEXT} AS DOUBLE) = floor(TRY_CAST({_SKU_TEXT} AS DOUBLE))
     AND abs(TRY_CAST({_SKU_TEXT} AS DOUBLE)) < 9.2e18
     THEN CAST(TRY_CAST({_SKU_TEXT} AS DOUBLE) AS BIGINT) END"""

_FIRST_COLUMNS = [
    "title",
    "body_html",
    "vendor",
    "product_category",
    "tags",
    "published",
    "option1_name",
    "option1_value",
    "variant_price",
    "variant_inventory_qty",
    "status",
]

_FIRSTS = ",\n    ".join(f"arg_min({c}, row_seq) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _FIRST_COLUMNS)

PRODUCTS_CTE = f"""cons AS (
  SELECT handle,
    {_FIRSTS},
    coalesce(string_agg(image_src, '; ' ORDER BY row_seq), '') AS image_links,
    arg_min(variant_sku, row_seq) FILTER (WHERE variant_sku IS NOT NULL) AS sku_text
  FROM product_export WHERE handle IS NOT NULL GROUP BY handle
),
products AS (SELECT *, {_SKU} AS sku FROM cons WHERE ({_SKU}) IS NOT NULL)"""

CAMPAIGN_CTE = f"""camp_items AS (
  SELECT handle, sku, i AS pos, item FROM (
    SELECT handle, sku, unnest(string_split(tags, ',')) AS item, generate_subscripts(string_split(tags, ','), 1) AS i
    FROM products WHERE tags IS NOT NULL)
  WHERE strpos(item, ':') > 0 AND {_strip("split_part(item, ':', 1)")} = 'Campaign'
),
campaigns AS (
  SELECT p.handle, p.sku,
    (SELECT {_strip("substr(c.item, strpos(c.item, ':') + 1)")} FROM camp_items c
      WHERE c.handle = p.handle ORDER BY c.pos LIMIT 1) AS campaign
  FROM products p
)"""

_ITEMS = f"""items AS (
  SELECT handle, sku, {_strip("split_part(item, ':', 1)")} AS prefix, substr(item, strpos(item, ':') + 1) AS raw
  FROM (SELECT handle, sku, {_strip("unnest(string_split(tags, ','))")} AS item FROM products WHERE tags IS NOT NULL)
  WHERE strpos(item, ':') > 0
)"""

_REC_VALUE = "regexp_replace(lower(" + _strip("regexp_replace(raw, '^(GG|AG)', '')") + "), '\\p{Nd}+$', '')"
_POP_VALUE = "lower(" + _strip("regexp_replace(raw, '^(GG|AG)', '')") + ")"
_TAG_CLEAN = _strip("regexp_replace(" + _strip("regexp_replace(" + _strip("raw") + ", '^(GG|AG)', '')") + ", '\\p{Nd}+$', '')")
_DESC_VALUE = f"CASE WHEN prefix = 'Tag' THEN lower({_TAG_CLEAN}) ELSE {_strip('raw')} END"
_VOCAB_VALUE = f"lower(CASE WHEN prefix = 'Tag' THEN {_TAG_CLEAN} ELSE {_strip('raw')} END)"

PAIRS_CTE = f"""{_ITEMS},
pairs AS (
  SELECT DISTINCT handle, sku, prefix || '_' || {_REC_VALUE} AS tag
  FROM items WHERE prefix IN ('Category', 'SKU Type', 'Tag')
)"""

_TRAIN = """train AS (
  SELECT * FROM web_order_lines
  WHERE fulfillment_status = 'fulfilled' AND cancelled = 'No' AND hour < TIMESTAMP '2025-06-01 00:00:00'
)"""

_WINDOW = """w AS (
  SELECT order_name, hour, customer_email, shipping_country, variant_sku, product_title, ordered_item_quantity
  FROM web_order_lines
  WHERE fulfillment_status = 'fulfilled' AND cancelled = 'No'
    AND hour >= TIMESTAMP '2025-05-01 00:00:00' AND hour <= TIMESTAMP '2025-05-31 23:00:00'
)"""

_DECAY = f"""{_WINDOW},
d AS (
  SELECT order_name, hour, customer_email, shipping_country, variant_sku, product_title,
    (epoch_us((SELECT max(hour) FROM w)) - epoch_us(hour)) / 86400e6 AS age_days
  FROM w
),
dec AS (SELECT *, exp(-0.3 * age_days) AS decay_score FROM d)"""

COUNTRY_RELEVANCE_CTE = f"""{_DECAY},
rel AS (
  SELECT shipping_country, product_title, variant_sku, sum(decay_score) AS relevance FROM dec
  WHERE shipping_country IS NOT NULL AND product_title IS NOT NULL AND variant_sku IS NOT NULL
  GROUP BY ALL
)"""

TOP_COUNTRY_CTE = f"""{COUNTRY_RELEVANCE_CTE},
top AS (
  SELECT * FROM (
    SELECT shipping_country, row_number() OVER (PARTITION BY shipping_country
        ORDER BY round(relevance, 9) DESC, product_title, variant_sku) AS rank,
      variant_sku, product_title, relevance FROM rel)
  WHERE rank <= 9
)"""

_ACTUAL = """actual AS (
  SELECT customer_email, shipping_country, variant_sku FROM holdout_lines
  WHERE customer_email IS NOT NULL AND shipping_country IS NOT NULL AND variant_sku IS NOT NULL
)"""

_SIGNATURES = f"""{PRODUCTS_CTE},
{PAIRS_CTE},
freq AS (SELECT tag FROM pairs GROUP BY tag HAVING count(DISTINCT handle) > 50),
vocab AS (SELECT list(tag ORDER BY tag) AS f,
                 coalesce(list(tag ORDER BY tag) FILTER (WHERE starts_with(tag, 'Category_')), []) AS c FROM freq),
ptags AS (SELECT handle, list(tag) AS t FROM pairs GROUP BY handle),
sig AS (
  SELECT p.handle, p.sku,
    coalesce(array_to_string(list_transform(coalesce(v.f, []), lambda x: CASE WHEN list_contains(coalesce(pt.t, []), x) THEN '1' ELSE '0' END), ''), '') AS ftag_id,
    coalesce(array_to_string(list_transform(coalesce(v.c, []), lambda x: CASE WHEN list_contains(coalesce(pt.t, []), x) THEN '1' ELSE '0' END), ''), '') AS fcat_id
  FROM products p LEFT JOIN ptags pt USING (handle) CROSS JOIN vocab v
)"""

_PROFILES = f"""{_TRAIN},
hist AS (SELECT DISTINCT customer_email, variant_sku FROM train
         WHERE customer_email IS NOT NULL AND variant_sku IS NOT NULL),
owned AS (SELECT DISTINCT h.customer_email, p.handle FROM hist h JOIN products p ON h.variant_sku = p.sku),
nprod AS (SELECT customer_email, count(*) AS n FROM owned GROUP BY customer_email),
prof AS (
  SELECT o.customer_email, pr.tag, count(*) AS c, any_value(n.n) AS n
  FROM owned o JOIN pairs pr USING (handle) JOIN nprod n USING (customer_email)
  GROUP BY o.customer_email, pr.tag
)"""

_SUBS = """subs AS (SELECT * FROM newsletter_subscribers WHERE email IS NOT NULL AND country IS NOT NULL),
region_mode AS (
  SELECT area, language, n_rows FROM (
    SELECT state_region AS area, locale_language AS language, count(*) AS n_rows,
      row_number() OVER (PARTITION BY state_region ORDER BY count(*) DESC, locale_language) AS r
    FROM subs WHERE state_region IS NOT NULL AND locale_language IS NOT NULL GROUP BY state_region, locale_language)
  WHERE r = 1
),
country_mode AS (
  SELECT area, language, n_rows FROM (
    SELECT country AS area, locale_language AS language, count(*) AS n_rows,
      row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, locale_language) AS r
    FROM subs WHERE locale_language IS NOT NULL GROUP BY country, locale_language)
  WHERE r = 1
)"""

_ISO_DATE = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"
)

REFERENCE_SQL: dict[str, str] = {
    "train_sales_window": f"""
WITH {_WINDOW} SELECT * FROM w""",
    "decay_scores": f"""
WITH {_DECAY}
SELECT order_name, hour, customer_email, shipping_country, variant_sku, product_title, age_days, decay_score FROM dec""",
    "country_relevance": f"""
WITH {COUNTRY_RELEVANCE_CTE} SELECT * FROM rel""",
    "global_relevance": f"""
WITH {_DECAY}
SELECT variant_sku, sum(decay_score) AS relevance FROM dec WHERE variant_sku IS NOT NULL GROUP BY variant_sku""",
    "top_skus_by_country": f"""
WITH {TOP_COUNTRY_CTE} SELECT shipping_country, rank, variant_sku, product_title, relevance FROM top""",
    "top_skus_global": f"""
WITH {_DECAY},
g AS (SELECT variant_sku, sum(decay_score) AS relevance FROM dec WHERE variant_sku IS NOT NULL GROUP BY variant_sku),
t AS (SELECT row_number() OVER (ORDER BY round(relevance, 9) DESC, variant_sku) AS rank, variant_sku, relevance FROM g
      QUALIFY rank <= 9),
c AS (SELECT DISTINCT shipping_country FROM w WHERE shipping_country IS NOT NULL)
SELECT c.shipping_country, t.rank, t.variant_sku, t.relevance FROM c CROSS JOIN t""",
    "campaign_top_skus_by_country": f"""
WITH {COUNTRY_RELEVANCE_CTE},
{PRODUCTS_CTE},
{CAMPAIGN_CTE},
j AS (SELECT r.*, c.handle, c.campaign FROM rel r JOIN campaigns c ON r.variant_sku = c.sku
      WHERE starts_with(c.campaign, '2411'))
SELECT shipping_country, rank, variant_sku, product_title, handle, campaign, relevance FROM (
  SELECT *, row_number() OVER (PARTITION BY shipping_country
      ORDER BY round(relevance, 9) DESC, product_title, variant_sku, handle) AS rank FROM j)
WHERE rank <= 9""",
    "trending_campaigns": f"""
WITH {_WINDOW},
{PRODUCTS_CTE},
{CAMPAIGN_CTE}
SELECT c.campaign, count(w.order_name) AS n_orders
FROM w JOIN campaigns c ON w.variant_sku = c.sku
WHERE w.hour > (SELECT max(hour) FROM w) - INTERVAL 7 DAY AND c.campaign IS NOT NULL
GROUP BY c.campaign""",
    "holdout_actual_purchases": f"""
WITH {_ACTUAL}
SELECT customer_email, shipping_country, list(variant_sku ORDER BY variant_sku) AS skus, count(*) AS n_lines
FROM actual GROUP BY customer_email, shipping_country""",
    "popularity_eval_by_country": f"""
WITH {TOP_COUNTRY_CTE},
{_ACTUAL},
keys AS (SELECT customer_email, shipping_country, count(*) AS n_lines FROM actual GROUP BY ALL),
hits AS (SELECT a.customer_email, a.shipping_country, count(*) AS hits FROM
           (SELECT DISTINCT * FROM actual) a JOIN (SELECT DISTINCT shipping_country, variant_sku FROM top) t
           USING (shipping_country, variant_sku) GROUP BY ALL),
sizes AS (SELECT shipping_country, count(*) AS n FROM top GROUP BY ALL)
SELECT k.customer_email, k.shipping_country, coalesce(h.hits, 0)::INTEGER AS hits,
  CASE WHEN coalesce(s.n, 0) = 0 THEN 0.0 ELSE coalesce(h.hits, 0) / least(9, s.n) END AS precision_at_k,
  coalesce(h.hits, 0) / k.n_lines AS recall_at_k
FROM keys k LEFT JOIN hits h USING (customer_email, shipping_country) LEFT JOIN sizes s USING (shipping_country)""",
    "purchase_history": f"""
WITH {_TRAIN}
SELECT customer_email, variant_sku, count(*) AS n_lines FROM train
WHERE customer_email IS NOT NULL AND variant_sku IS NOT NULL GROUP BY ALL""",
    "shared_train_holdout_customers": f"""
WITH {_TRAIN},
t AS (SELECT customer_email, count(*) AS n_train_lines FROM train WHERE customer_email IS NOT NULL GROUP BY ALL),
h AS (SELECT customer_email, count(*) AS n_holdout_lines FROM holdout_lines WHERE customer_email IS NOT NULL GROUP BY ALL)
SELECT customer_email, n_train_lines, n_holdout_lines FROM t JOIN h USING (customer_email)""",
    "holdout_known_lines": f"""
WITH {_TRAIN},
{PRODUCTS_CTE},
known AS (SELECT DISTINCT customer_email FROM train WHERE customer_email IS NOT NULL AND variant_sku IS NOT NULL)
SELECT h.customer_email, h.shipping_country, h.variant_sku, p.handle, h.hour
FROM holdout_lines h JOIN known k USING (customer_email) JOIN products p ON h.variant_sku = p.sku""",
    "user_tag_profiles": f"""
WITH {PRODUCTS_CTE},
{PAIRS_CTE},
{_PROFILES}
SELECT customer_email, tag, c / n AS weight, n AS n_products FROM prof""",
    "customer_group_interactions": f"""
WITH {_SIGNATURES},
{_TRAIN}
SELECT t.customer_email, s.ftag_id AS group_id, count(*) AS n_interactions
FROM train t JOIN sig s ON t.variant_sku = s.sku
WHERE t.customer_email IS NOT NULL AND s.ftag_id IS NOT NULL GROUP BY ALL""",
    "group_item_popularity": f"""
WITH {_SIGNATURES},
{CAMPAIGN_CTE},
{_TRAIN},
g AS (
  SELECT s.ftag_id, s.fcat_id, t.variant_sku, t.product_title, c.campaign, sum(t.ordered_item_quantity) AS quantity
  FROM train t JOIN sig s ON t.variant_sku = s.sku JOIN campaigns c ON c.handle = s.handle
  WHERE t.variant_sku IS NOT NULL AND t.product_title IS NOT NULL
  GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY ftag_id
    ORDER BY quantity DESC, variant_sku, product_title, fcat_id, campaign NULLS FIRST) AS rank_in_group FROM g""",
    "subscriber_language_mode": f"""
WITH {_SUBS}
SELECT 'region' AS level, area, language, n_rows FROM region_mode
UNION ALL SELECT 'country', area, language, n_rows FROM country_mode""",
    "subscriber_language_fill": f"""
WITH {_SUBS}
SELECT customer_id, email, country, state_region,
  coalesce(s.locale_language, r.language, c.language) AS language,
  CASE WHEN s.locale_language IS NOT NULL THEN 'given' WHEN r.language IS NOT NULL THEN 'region'
       WHEN c.language IS NOT NULL THEN 'country' END AS language_source
FROM subs s LEFT JOIN region_mode r ON s.state_region = r.area LEFT JOIN country_mode c ON s.country = c.area
WHERE coalesce(s.locale_language, r.language, c.language) IS NOT NULL""",
    "store_entities": """
SELECT entity, count(DISTINCT sales_header_pos_id) AS n_receipts, count(*) AS n_lines
FROM pos_transactions WHERE entity IS NOT NULL GROUP BY entity""",
    "store_transactions_profile": """
SELECT count(DISTINCT sales_header_pos_id) AS n_receipts, min(date) AS min_date, max(date) AS max_date,
  count(DISTINCT entity) AS n_entities, count(*) AS n_rows FROM pos_transactions""",
    "store_valid_transactions": f"""
SELECT sales_header_pos_id, line_no, date, {_ISO_DATE} AS date_parsed, entity, variant_sku, quantity, amount,
  source_year, till_id
FROM pos_transactions WHERE return_code IS NULL AND flag_canceled = 0""",
    "distinct_flag_values": """
SELECT 'return_code' AS column_name, return_code AS value, count(*) AS n_rows FROM pos_transactions
WHERE return_code IS NOT NULL GROUP BY return_code
UNION ALL
SELECT 'flag_canceled', CAST(flag_canceled AS VARCHAR), count(*) FROM pos_transactions GROUP BY flag_canceled""",
    "date_parse_check": f"""
WITH p AS (SELECT source_year, date, {_ISO_DATE} AS d FROM pos_transactions)
SELECT coalesce(source_year, 'all') AS source_year, count(*) AS n_rows, count(*) FILTER (WHERE date IS NULL) AS n_null,
  count(*) FILTER (WHERE date IS NOT NULL AND d IS NULL) AS n_unparsable, min(d) AS min_date, max(d) AS max_date
FROM p GROUP BY ROLLUP (source_year)""",
    "duplicate_row_count": """
SELECT 'web_order_lines' AS table_name, count(*) AS n_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_order_lines)) AS n_duplicates
FROM web_order_lines""",
    "dense_vector_topk": """
WITH v AS (SELECT vec_id, embedding::DOUBLE[] AS e FROM embeddings),
q AS (SELECT vec_id AS query_id, e AS qe FROM v WHERE vec_id < 20),
s AS (
  SELECT query_id, vec_id,
    CASE WHEN qe IS NULL OR e IS NULL OR list_dot_product(qe, qe) = 0 OR list_dot_product(e, e) = 0 THEN 0.0
         ELSE list_dot_product(qe, e) / (sqrt(list_dot_product(qe, qe)) * sqrt(list_dot_product(e, e))) END AS similarity
  FROM q CROSS JOIN v
)
SELECT query_id, rank, vec_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, vec_id) AS rank FROM s)
WHERE rank <= 10""",
}

_SHARED = """shared AS (
  SELECT customer_email FROM (SELECT DISTINCT customer_email FROM train WHERE customer_email IS NOT NULL)
  JOIN (SELECT DISTINCT customer_email FROM holdout_lines WHERE customer_email IS NOT NULL) USING (customer_email)
)"""

# Exact cosine over every (shared customer with a profile, consolidated product) pair.
_CANDS = f"""{PRODUCTS_CTE},
{CAMPAIGN_CTE},
{PAIRS_CTE},
{_PROFILES},
{_SHARED},
uw AS (SELECT customer_email, tag, c / n AS w FROM prof WHERE customer_email IN (SELECT customer_email FROM shared)),
unorm AS (SELECT customer_email, sqrt(sum(w * w)) AS nu FROM uw GROUP BY customer_email),
pk AS (SELECT handle, count(*) AS k FROM pairs GROUP BY handle),
dot AS (SELECT uw.customer_email, p.handle, sum(uw.w) AS d FROM uw JOIN pairs p USING (tag) GROUP BY ALL),
sims AS (
  SELECT u.customer_email, pr.handle, pr.sku,
    CASE WHEN coalesce(dot.d, 0) = 0 OR pk.k IS NULL THEN 0.0 ELSE dot.d / (u.nu * sqrt(pk.k)) END AS similarity
  FROM unorm u CROSS JOIN products pr
  LEFT JOIN dot ON dot.customer_email = u.customer_email AND dot.handle = pr.handle
  LEFT JOIN pk ON pk.handle = pr.handle
),
cands AS (
  SELECT customer_email, rank, handle, sku, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_email ORDER BY round(similarity, 12) DESC, sku, handle) AS rank
    FROM sims)
  WHERE rank <= 500
),
unbought AS (
  SELECT c.* FROM cands c
  WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.customer_email = c.customer_email AND h.variant_sku = c.sku)
),
recs AS (
  SELECT customer_email, new_rank AS rank, handle, sku, title, similarity FROM (
    SELECT u.customer_email, row_number() OVER (PARTITION BY u.customer_email ORDER BY u.rank) AS new_rank,
      u.handle, u.sku, p.title, u.similarity
    FROM unbought u JOIN products p USING (handle))
  WHERE new_rank <= 9
),
camp_recs AS (
  SELECT customer_email, new_rank AS rank, handle, sku, campaign, similarity FROM (
    SELECT u.customer_email, row_number() OVER (PARTITION BY u.customer_email ORDER BY u.rank) AS new_rank,
      u.handle, u.sku, c.campaign, u.similarity
    FROM unbought u JOIN campaigns c USING (handle)
    WHERE starts_with(c.campaign, '2411'))
  WHERE new_rank <= 9
),
known AS (
  SELECT h.customer_email, h.variant_sku FROM holdout_lines h
  JOIN (SELECT DISTINCT customer_email FROM hist) k USING (customer_email)
  JOIN products p ON h.variant_sku = p.sku
),
cusers AS (SELECT customer_email, count(*) AS n_actual FROM known GROUP BY customer_email),
ceval AS (
  SELECT s.scope, u.customer_email, u.n_actual,
    coalesce(h.hits, 0)::INTEGER AS hits,
    CASE WHEN coalesce(z.n, 0) = 0 THEN 0.0 ELSE coalesce(h.hits, 0) / least(9, z.n) END AS precision_at_k,
    coalesce(h.hits, 0) / u.n_actual AS recall_at_k,
    coalesce(z.n, 0) = 0 AS is_empty
  FROM cusers u CROSS JOIN (VALUES ('all'), ('campaign_2411')) s(scope)
  LEFT JOIN (
    SELECT 'all' AS scope, customer_email, count(*) AS n FROM recs GROUP BY ALL
    UNION ALL SELECT 'campaign_2411', customer_email, count(*) FROM camp_recs GROUP BY ALL
  ) z ON z.scope = s.scope AND z.customer_email = u.customer_email
  LEFT JOIN (
    SELECT l.scope, l.customer_email, count(*) AS hits FROM
      (SELECT DISTINCT 'all' AS scope, customer_email, sku FROM recs
       UNION ALL SELECT DISTINCT 'campaign_2411', customer_email, sku FROM camp_recs) l
      JOIN (SELECT DISTINCT customer_email, variant_sku FROM known) a
        ON a.customer_email = l.customer_email AND a.variant_sku = l.sku
    GROUP BY ALL
  ) h ON h.scope = s.scope AND h.customer_email = u.customer_email
)"""

_CGI = f"""{_SIGNATURES},
{CAMPAIGN_CTE},
{_TRAIN},
cgi AS (
  SELECT t.customer_email, s.ftag_id AS group_id, count(*) AS n_interactions
  FROM train t JOIN sig s ON t.variant_sku = s.sku WHERE t.customer_email IS NOT NULL GROUP BY ALL
),
gip AS (
  SELECT *, row_number() OVER (PARTITION BY ftag_id
      ORDER BY quantity DESC, variant_sku, product_title, fcat_id, campaign NULLS FIRST) AS rank_in_group
  FROM (
    SELECT s.ftag_id, s.fcat_id, t.variant_sku, t.product_title, c.campaign, sum(t.ordered_item_quantity) AS quantity
    FROM train t JOIN sig s ON t.variant_sku = s.sku JOIN campaigns c ON c.handle = s.handle
    WHERE t.variant_sku IS NOT NULL AND t.product_title IS NOT NULL GROUP BY ALL)
)"""

_POP_LISTS = f"""{TOP_COUNTRY_CTE},
{PRODUCTS_CTE},
{CAMPAIGN_CTE},
{_ACTUAL},
g AS (SELECT variant_sku, sum(decay_score) AS relevance FROM dec WHERE variant_sku IS NOT NULL GROUP BY variant_sku),
gtop AS (SELECT row_number() OVER (ORDER BY round(relevance, 9) DESC, variant_sku) AS rank, variant_sku FROM g
         QUALIFY rank <= 9),
general AS (SELECT c.shipping_country, t.rank, t.variant_sku
            FROM (SELECT DISTINCT shipping_country FROM w WHERE shipping_country IS NOT NULL) c CROSS JOIN gtop t),
camp AS (
  SELECT shipping_country, rank, variant_sku FROM (
    SELECT r.*, c.handle, row_number() OVER (PARTITION BY r.shipping_country
        ORDER BY round(r.relevance, 9) DESC, r.product_title, r.variant_sku, c.handle) AS rank
    FROM rel r JOIN campaigns c ON r.variant_sku = c.sku WHERE starts_with(c.campaign, '2411'))
  WHERE rank <= 9
),
lists AS (
  SELECT 'general' AS scope, shipping_country, rank, variant_sku FROM general
  UNION ALL SELECT 'country', shipping_country, rank, variant_sku FROM top
  UNION ALL SELECT 'campaign', shipping_country, rank, variant_sku FROM camp
),
keys AS (SELECT customer_email, shipping_country, count(*) AS n_lines FROM actual GROUP BY ALL),
peval AS (
  SELECT s.scope, k.customer_email, k.shipping_country,
    CASE WHEN coalesce(z.n, 0) = 0 THEN 0.0 ELSE coalesce(h.hits, 0) / least(9, z.n) END AS precision_at_k,
    coalesce(h.hits, 0) / k.n_lines AS recall_at_k
  FROM keys k CROSS JOIN (VALUES ('general'), ('country'), ('campaign')) s(scope)
  LEFT JOIN (SELECT scope, shipping_country, count(*) AS n FROM lists GROUP BY ALL) z
    ON z.scope = s.scope AND z.shipping_country = k.shipping_country
  LEFT JOIN (
    SELECT l.scope, a.customer_email, a.shipping_country, count(*) AS hits
    FROM (SELECT DISTINCT scope, shipping_country, variant_sku FROM lists) l
    JOIN (SELECT DISTINCT * FROM actual) a USING (shipping_country, variant_sku) GROUP BY ALL
  ) h ON h.scope = s.scope AND h.customer_email = k.customer_email AND h.shipping_country = k.shipping_country
)"""

_CLEAN_COLUMNS = (
    "order_name, hour, customer_email, shipping_country, variant_sku, product_title, ordered_item_quantity, ingested_at"
)
CLEAN_SALES_SQL = f"""SELECT {_CLEAN_COLUMNS}, CAST(hour AS DATE) AS sale_date FROM web_order_lines
WHERE fulfillment_status = 'fulfilled' AND cancelled = 'No'"""

_POS_TYPES = [
    ("sales_header_pos_id", "string"),
    ("line_no", "int"),
    ("date", "string"),
    ("entity", "string"),
    ("return_code", "string"),
    ("flag_canceled", "int"),
    ("variant_sku", "bigint"),
    ("quantity", "double"),
    ("amount", "double"),
    ("source_year", "string"),
    ("till_id", "string"),
]

_SUB_COLUMNS = [
    "customer_id",
    "email",
    "country",
    "state_region",
    "locale_language",
    "created_at",
    "accepts_email_marketing",
]

REFERENCE_SQL.update(
    {
        "cosine_topk_products": f"""
WITH {_CANDS} SELECT customer_email, rank, handle, sku, similarity FROM cands""",
        "content_recommendations": f"""
WITH {_CANDS} SELECT customer_email, rank, handle, sku, title, similarity FROM recs""",
        "content_campaign_recommendations": f"""
WITH {_CANDS} SELECT customer_email, rank, handle, sku, campaign, similarity FROM camp_recs""",
        "content_eval": f"""
WITH {_CANDS}
SELECT scope, customer_email, n_actual, hits, precision_at_k, recall_at_k, is_empty FROM ceval""",
        "content_recommender": f"""
WITH {_CANDS}
SELECT scope, count(*) AS n_users, avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
  count(*) FILTER (WHERE is_empty) AS n_empty
FROM ceval GROUP BY scope""",
        "users_without_campaign_recs": f"""
WITH {_CANDS}
SELECT count(*) AS n_users, count(*) FILTER (WHERE is_empty) AS n_empty FROM ceval WHERE scope = 'campaign_2411'""",
        "popularity_recommender": f"""
WITH {_POP_LISTS}
SELECT scope, count(*) AS n_pairs, avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k
FROM peval GROUP BY scope""",
        "dense_user_item_ids": f"""
WITH {_CGI}
SELECT 'user' AS kind, customer_email AS value, (row_number() OVER (ORDER BY customer_email) - 1)::INTEGER AS idx
FROM (SELECT DISTINCT customer_email FROM cgi)
UNION ALL
SELECT 'item', group_id, (row_number() OVER (ORDER BY group_id) - 1)::INTEGER FROM (SELECT DISTINCT group_id FROM cgi)""",
        "resolve_groups_to_skus": f"""
WITH {_CGI},
{_SHARED},
hist AS (SELECT DISTINCT customer_email, variant_sku FROM train
         WHERE customer_email IS NOT NULL AND variant_sku IS NOT NULL),
gorder AS (SELECT group_id, row_number() OVER (ORDER BY sum(n_interactions) DESC, group_id) AS grank
           FROM cgi GROUP BY group_id),
picks AS (
  SELECT s.customer_email, g.group_id, g.grank, arg_min(p.variant_sku, p.rank_in_group) AS variant_sku
  FROM shared s CROSS JOIN gorder g JOIN gip p ON p.ftag_id = g.group_id
  WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.customer_email = s.customer_email AND h.variant_sku = p.variant_sku)
  GROUP BY ALL
)
SELECT customer_email, rank, variant_sku, group_id FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_email ORDER BY grank) AS rank FROM picks)
WHERE rank <= 9""",
        "column_null_counts": "\nUNION ALL\n".join(
            f"SELECT 'newsletter_subscribers' AS table_name, '{c}' AS column_name, {i + 1} AS position, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM newsletter_subscribers"
            for i, c in enumerate(_SUB_COLUMNS)
        ),
        "store_transactions_quality": "\nUNION ALL\n".join(
            f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(DISTINCT {c}) AS n_distinct FROM pos_transactions"
            for i, (c, t) in enumerate(_POS_TYPES)
        ),
    }
)

REFERENCE_SQL["sales_by_country_week"] = """
SELECT shipping_country, CAST(date_trunc('week', hour) AS DATE) AS week_start, count(*) AS n_lines,
  count(DISTINCT order_name) AS n_orders, count(DISTINCT customer_email) AS n_customers,
  sum(ordered_item_quantity) AS units
FROM web_order_lines WHERE fulfillment_status = 'fulfilled' AND cancelled = 'No'
GROUP BY ALL"""

# Cosine between each shared customer's training and hold-out tag counts.
REFERENCE_SQL["customer_tag_drift"] = f"""
WITH {PRODUCTS_CTE},
{PAIRS_CTE},
{_PROFILES},
{_SHARED},
hhist AS (SELECT DISTINCT customer_email, variant_sku FROM holdout_lines
          WHERE customer_email IS NOT NULL AND variant_sku IS NOT NULL),
howned AS (SELECT DISTINCT h.customer_email, p.handle FROM hhist h JOIN products p ON h.variant_sku = p.sku),
hprof AS (SELECT o.customer_email, pr.tag, count(*) AS c FROM howned o JOIN pairs pr USING (handle) GROUP BY ALL),
t AS (SELECT customer_email, tag, c FROM prof WHERE customer_email IN (SELECT customer_email FROM shared)),
h AS (SELECT customer_email, tag, c FROM hprof WHERE customer_email IN (SELECT customer_email FROM shared)),
j AS (
  SELECT coalesce(t.customer_email, h.customer_email) AS customer_email, t.c AS tc, h.c AS hc
  FROM t FULL JOIN h ON t.customer_email = h.customer_email AND t.tag = h.tag
),
agg AS (
  SELECT customer_email, count(tc) AS nt, count(hc) AS nh, count(tc * hc) AS nc,
    sum(coalesce(tc, 0) * coalesce(hc, 0)) AS d,
    sqrt(sum(coalesce(tc, 0) * coalesce(tc, 0))) AS normt, sqrt(sum(coalesce(hc, 0) * coalesce(hc, 0))) AS normh
  FROM j GROUP BY customer_email
)
SELECT s.customer_email, coalesce(nt, 0) AS n_train_tags, coalesce(nh, 0) AS n_holdout_tags,
  coalesce(nc, 0) AS n_common_tags, CASE WHEN coalesce(d, 0) > 0 THEN d / (normt * normh) ELSE 0.0 END AS tag_cosine
FROM shared s LEFT JOIN agg USING (customer_email)"""

# One customer's lists side by side (the smallest shared email by default).
REFERENCE_SQL["customer_recommendation_report"] = f"""
WITH {_CANDS},
{TOP_COUNTRY_CTE},
who AS (SELECT min(customer_email) AS e FROM shared),
countries AS (
  SELECT DISTINCT customer_email, shipping_country FROM holdout_lines
  WHERE customer_email = (SELECT e FROM who) AND shipping_country IS NOT NULL AND variant_sku IS NOT NULL
),
titles AS (SELECT sku, arg_min_null(title, handle) AS title FROM products GROUP BY sku),
picked AS (
  SELECT c.customer_email, 'country' AS source, c.shipping_country, t.rank, t.variant_sku AS sku
  FROM countries c JOIN top t USING (shipping_country)
  UNION ALL
  SELECT customer_email, 'content', NULL, rank, sku FROM recs WHERE customer_email = (SELECT e FROM who)
  UNION ALL
  SELECT customer_email, 'content_campaign', NULL, rank, sku FROM camp_recs WHERE customer_email = (SELECT e FROM who)
)
SELECT p.customer_email, p.source, p.shipping_country, p.rank::INTEGER AS rank, p.sku, ti.title
FROM picked p LEFT JOIN titles ti USING (sku)"""

# Hold-out lines of shared customers that repeat a training purchase.
REFERENCE_SQL["holdout_repeat_purchases"] = f"""
WITH {_TRAIN},
{_SHARED},
hist AS (SELECT DISTINCT customer_email, variant_sku FROM train
         WHERE customer_email IS NOT NULL AND variant_sku IS NOT NULL),
l AS (
  SELECT h.customer_email, h.variant_sku, k.customer_email IS NOT NULL AS bought
  FROM holdout_lines h LEFT JOIN hist k USING (customer_email, variant_sku)
  WHERE h.variant_sku IS NOT NULL AND h.customer_email IN (SELECT customer_email FROM shared)
),
agg AS (
  SELECT customer_email, count(*) AS n, count(*) FILTER (WHERE bought) AS r,
    count(DISTINCT variant_sku) AS ns, count(DISTINCT variant_sku) FILTER (WHERE bought) AS nr
  FROM l GROUP BY customer_email
)
SELECT s.customer_email, coalesce(n, 0) AS n_holdout_lines, coalesce(r, 0) AS n_repeat_lines,
  coalesce(ns, 0) AS n_holdout_skus, coalesce(nr, 0) AS n_repeat_skus,
  CASE WHEN coalesce(n, 0) > 0 THEN r / n ELSE 0.0 END AS repeat_share
FROM shared s LEFT JOIN agg USING (customer_email)"""

_WEEKLY = """
SELECT shipping_country, variant_sku, sum(ordered_item_quantity) AS units,
  CAST({first} AS DATE) + 7 * CAST(floor(date_diff('day', CAST({first} AS DATE), CAST(hour AS DATE)) / 7.0) AS INT)
    AS week_start
FROM {table} WHERE fulfillment_status = 'fulfilled' AND cancelled = 'No' AND shipping_country IS NOT NULL
  AND variant_sku IS NOT NULL AND hour >= {first} AND hour < {end}
GROUP BY ALL"""

REFERENCE_SQL["weekly_trending_skus"] = f"""
WITH w AS ({_WEEKLY.format(table='web_order_lines', first="TIMESTAMP '2025-03-02'", end="TIMESTAMP '2025-06-01'")})
SELECT c.shipping_country, c.week_start, CAST(row_number() OVER (PARTITION BY c.shipping_country, c.week_start
    ORDER BY round(c.units / p.units, 9) DESC, c.units DESC, c.variant_sku) AS INT) AS rank,
  c.variant_sku, c.units, p.units AS previous_units, c.units / p.units AS lift
FROM w c JOIN w p ON p.shipping_country = c.shipping_country AND p.variant_sku = c.variant_sku
  AND p.week_start = c.week_start - 7
WHERE p.units >= 5 AND c.units / p.units > 1 QUALIFY rank <= 9"""

REFERENCE_SQL["seasonal_skus_by_country"] = f"""
WITH w AS ({_WEEKLY.format(table='web_order_history', first="TIMESTAMP '2024-03-03'", end="TIMESTAMP '2024-06-09'")})
SELECT shipping_country, week_start + 364 AS week_start, CAST(row_number() OVER (PARTITION BY shipping_country, week_start
    ORDER BY units DESC, variant_sku) AS INT) AS rank, variant_sku, units
FROM w WHERE units > 0 QUALIFY rank <= 9"""

_STACKED = "(SELECT * FROM web_order_history UNION ALL SELECT * FROM web_order_lines)"

REFERENCE_SQL["popularity_backtest"] = f"""
WITH sold AS {_STACKED},
weeks AS (SELECT DATE '2025-03-02' + 7 * i::INT AS t FROM range(14) r(i)),
win AS (
  SELECT t, s.* FROM weeks JOIN sold s ON s.hour >= t - INTERVAL 31 DAY AND s.hour <= t - INTERVAL 1 HOUR
  WHERE fulfillment_status = 'fulfilled' AND cancelled = 'No'
),
rel AS (
  SELECT t, shipping_country, product_title, variant_sku,
    sum(exp(-0.3 * (epoch_us(latest) - epoch_us(hour)) / 86400e6)) AS relevance
  FROM win JOIN (SELECT t, max(hour) AS latest FROM win GROUP BY t) USING (t)
  WHERE shipping_country IS NOT NULL AND product_title IS NOT NULL AND variant_sku IS NOT NULL GROUP BY ALL
),
units AS ({_WEEKLY.format(table="sold", first="TIMESTAMP '2025-02-16'", end="TIMESTAMP '2025-06-01'")}),
last_year AS ({_WEEKLY.format(table="web_order_history", first="TIMESTAMP '2024-03-03'", end="TIMESTAMP '2024-06-09'")}),
lists AS (
  SELECT 'decayed' AS model, t, shipping_country, variant_sku FROM rel
  QUALIFY row_number() OVER (PARTITION BY t, shipping_country
    ORDER BY round(relevance, 9) DESC, product_title, variant_sku) <= 9
  UNION ALL
  SELECT 'trending', c.week_start + 7, c.shipping_country, c.variant_sku
  FROM units c JOIN units p ON p.shipping_country = c.shipping_country AND p.variant_sku = c.variant_sku
    AND p.week_start = c.week_start - 7
  WHERE p.units >= 5 AND c.units > p.units
  QUALIFY row_number() OVER (PARTITION BY c.shipping_country, c.week_start
    ORDER BY round(c.units / p.units, 9) DESC, c.units DESC, c.variant_sku) <= 9
  UNION ALL
  SELECT 'seasonal', week_start + 364, shipping_country, variant_sku FROM last_year WHERE units > 0
  QUALIFY row_number() OVER (PARTITION BY shipping_country, week_start ORDER BY units DESC, variant_sku) <= 9
),
bought AS (
  SELECT t, customer_email, shipping_country, variant_sku FROM weeks
  JOIN sold ON hour >= t AND hour < t + INTERVAL 7 DAY AND hour < TIMESTAMP '2025-06-01'
  UNION ALL SELECT DATE '2025-06-01', customer_email, shipping_country, variant_sku FROM holdout_lines
),
lines AS (SELECT * FROM bought
  WHERE customer_email IS NOT NULL AND shipping_country IS NOT NULL AND variant_sku IS NOT NULL),
pairs AS (SELECT t, customer_email, shipping_country, count(*) AS n FROM lines GROUP BY ALL),
hits AS (
  SELECT model, t, customer_email, shipping_country, count(DISTINCT variant_sku) AS hits
  FROM lines JOIN lists USING (t, shipping_country, variant_sku) GROUP BY ALL
),
sizes AS (SELECT model, t, shipping_country, count(*) AS size FROM lists GROUP BY ALL)
SELECT t AS week_start, model, count(*) AS n_pairs, avg(coalesce(hits / least(9, size), 0)) AS precision_at_k,
  avg(coalesce(hits, 0) / n) AS recall_at_k
FROM pairs CROSS JOIN (SELECT unnest(['decayed', 'trending', 'seasonal']) AS model)
LEFT JOIN hits USING (model, t, customer_email, shipping_country) LEFT JOIN sizes USING (model, t, shipping_country)
GROUP BY ALL"""


def _address(x: str) -> str:
    return f"nullif(lower({_strip(x)}), '')"

REFERENCE_SQL["reorder_intervals"] = f"""
WITH days AS (
  SELECT DISTINCT lower({_strip('customer_email')}) AS email, variant_sku AS sku, CAST(hour AS DATE) AS day
  FROM (SELECT customer_email, variant_sku, hour, fulfillment_status, cancelled FROM web_order_history
        UNION ALL SELECT customer_email, variant_sku, hour, fulfillment_status, cancelled FROM web_order_lines)
  WHERE fulfillment_status = 'fulfilled' AND cancelled = 'No' AND variant_sku IS NOT NULL AND hour < TIMESTAMP '2025-06-01'
    AND {_strip('customer_email')} <> ''),
intervals AS (
  SELECT sku, lead(day) OVER (PARTITION BY email, sku ORDER BY day) AS next, coalesce(next, DATE '2025-06-01') - day AS s
  FROM days),
lengths AS (SELECT sku, s, count(next) AS f, count(*) AS n FROM intervals GROUP BY sku, s),
risk AS (SELECT *, sum(n) OVER (PARTITION BY sku ORDER BY s DESC) AS r FROM lengths),
survival AS (SELECT *, product(1 - f / r) OVER (PARTITION BY sku ORDER BY s) AS w FROM risk)
SELECT sku, CAST(sum(f) AS BIGINT) AS n_finished, CAST(sum(n) - sum(f) AS BIGINT) AS n_unfinished,
       1 - coalesce(arg_max(w, s) FILTER (WHERE s <= 30), 1) AS share_30, 1 - coalesce(arg_max(w, s) FILTER (WHERE s <= 90), 1) AS share_90,
       1 - coalesce(arg_max(w, s) FILTER (WHERE s <= 180), 1) AS share_180,
       CAST(min(s) FILTER (WHERE round(w, 9) <= 0.5) AS INTEGER) AS median_days
FROM survival GROUP BY sku"""
