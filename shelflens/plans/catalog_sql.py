"""DuckDB reference queries for ``plans.catalog``."""

_PLAN_CTE = "plan AS (SELECT *, category || '/' || sha1(query_text || '|' || sort_order)[:10] AS folder FROM search_plan)"

_PARSED_PAGES_CTE = """
parsed AS (
    SELECT page_path, saved_at,
           CASE WHEN json_valid(body) THEN
               CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS items
    FROM search_pages)"""


def _build_product_occurrences_cte(pages_table: str) -> str:
    return (
        """
nested AS (
    SELECT page_path, saved_at, generate_subscripts(items, 1)::INT AS position, json_transform(unnest(items), '{
        "id": "BIGINT", "name": "VARCHAR", "brand": "VARCHAR", "supplier": "VARCHAR", "subjectId": "BIGINT",
        "reviewRating": "DOUBLE", "rating": "DOUBLE", "feedbacks": "BIGINT", "pics": "INT",
        "salePriceU": "BIGINT", "priceU": "BIGINT", "colors": [{"name": "VARCHAR"}],
        "sizes": [{"price": {"total": "BIGINT", "product": "BIGINT", "basic": "BIGINT"}}]}') AS p
    FROM """
        + pages_table
        + """),
listed AS (
    SELECT *, coalesce([color.name FOR color IN p.colors IF color.name != ''], []) AS names,
           list_concat(flatten([[s.price.total, s.price.product, s.price.basic] FOR s IN p.sizes]),
                       [p.salePriceU, p.priceU]) AS prices
    FROM nested),
sightings AS (
    SELECT page_path, saved_at, position, p.id AS nm_id, p.name, p.brand, split_part(page_path, '/', 1) AS category,
           p.subjectId AS subject_id, list_filter(prices, lambda price: price != 0)[1] / 100 AS price,
           coalesce(p.reviewRating, p.rating, 0) AS rating, coalesce(p.feedbacks, 0) AS n_reviews,
           coalesce(p.pics, 0) AS n_photos, coalesce(array_to_string(names, '; '), '') AS colors,
           len(names)::INT AS n_colors, p.supplier
    FROM listed)"""
    )


_PRODUCT_OCCURRENCES_CTE = _build_product_occurrences_cte("parsed")

_RESPONSES_CTE = """
answers AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data.products[*]') END AS items
    FROM search_responses),
chosen AS (
    SELECT * FROM answers WHERE http_status = 200 AND len(items) > 0
    QUALIFY row_number() OVER (
        PARTITION BY query_text, sort_order, page_no ORDER BY attempt, api_version DESC, response_id) = 1)"""

_REPAIRED_PAGES_CTE = """
offers AS (
    SELECT DISTINCT printf('%s/page_%03d.json', folder, page_no) AS page_path, response_id, items
    FROM chosen JOIN plan USING (query_text, sort_order)),
repaired AS (
    SELECT page_path, saved_at, coalesce(parsed.items, offers.items) AS items,
           CASE WHEN parsed.items IS NOT NULL THEN 'kept' WHEN saved_at IS NULL THEN 'inserted'
                WHEN response_id IS NULL THEN 'corrupt' ELSE 'replaced' END AS action,
           CASE WHEN parsed.items IS NULL THEN response_id END AS response_id
    FROM parsed FULL JOIN offers USING (page_path))"""


def _build_pagination_sql(pages_table: str) -> str:
    """Build a recursive query that replays pagination per category, one row per page. ``met`` accumulates seen ids."""
    return f"""
    WITH RECURSIVE
    entries AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY plan_no) AS entry_no FROM plan),
    page_ids AS (SELECT page_path AS path, [(item ->> 'id')::BIGINT FOR item IN items] AS ids FROM {pages_table}),
    steps(category, entry_no, plan_no, page_no, page_path, met, n_new, stale, stop_reason) AS (
        SELECT DISTINCT category, 0::BIGINT, NULL::BIGINT, 0, '', []::BIGINT[], 0::BIGINT, 0, 'start' FROM plan
        UNION ALL
        SELECT category, entry_no, plan_no, page_no, page_path, now_met, len(now_met) - len(met) AS gain,
               if(gain > 0, 0, stale + 1) AS now_stale,
               CASE WHEN ids IS NULL THEN 'nodata' WHEN len(ids) = 0 THEN 'empty'
                    WHEN now_stale = 3 THEN 'stale' WHEN page_no = 40 THEN 'max_pages' END
        FROM (SELECT *, printf('%s/page_%03d.json', folder, page_no) AS page_path,
                     list_distinct(list_concat(met, [id FOR id IN ids IF id != 0])) AS now_met
              FROM (SELECT category, met, entry_no + (stop_reason IS NOT NULL)::INT AS entry_no,
                           if(stop_reason IS NULL, page_no + 1, 1) AS page_no,
                           if(stop_reason IS NULL, stale, 0) AS stale
                    FROM steps)
              JOIN entries USING (category, entry_no)
              LEFT JOIN page_ids ON path = printf('%s/page_%03d.json', folder, page_no)))
    SELECT * EXCLUDE (met), coalesce(entry_no <= min(entry_no) FILTER (stop_reason = 'nodata') OVER (
        PARTITION BY category), true) AS reached
    FROM steps WHERE entry_no > 0"""


def _build_status_sql(pages_table: str) -> str:
    return f"""
    SELECT category, least(sum(n_new), 4000)::BIGINT AS n_products,
           CASE WHEN sum(n_new) >= 4000 THEN 'target' WHEN bool_or(stop_reason = 'nodata') THEN 'nodata'
                ELSE 'exhausted' END AS reason,
           CASE WHEN sum(n_new) < 4000 THEN max(page_path) FILTER (stop_reason = 'nodata') END AS blocked_path
    FROM ({_build_pagination_sql(pages_table)}) WHERE reached GROUP BY category"""


def _build_collected_catalog_cte(pages_table: str) -> str:
    return f"""{_build_product_occurrences_cte(pages_table)},
first_sightings AS (
    SELECT sightings.*, plan_no, page_no FROM ({_build_pagination_sql(pages_table)}) JOIN sightings USING (page_path, category)
    WHERE reached AND nm_id != 0
    QUALIFY row_number() OVER (PARTITION BY category, nm_id ORDER BY plan_no, page_no, position) = 1),
within_quota AS (
    SELECT * FROM first_sightings JOIN (SELECT category, min(plan_no) AS turn FROM plan GROUP BY ALL) USING (category)
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY plan_no, page_no, position) <= 4000),
collected AS (
    SELECT row_number() OVER (ORDER BY turn, plan_no, page_no, position) AS seq,
           * EXCLUDE (page_path, saved_at, position, plan_no, page_no, turn)
    FROM within_quota)"""


# CTE chain ending in "collected", the catalog built from the cached pages.
COLLECTED_CATALOG_CTE = (
    f"{_PLAN_CTE}, {_PARSED_PAGES_CTE}, {_build_collected_catalog_cte('parsed')}"
)

FLATTENED_PRODUCTS = f"WITH {_PARSED_PAGES_CTE}, {_PRODUCT_OCCURRENCES_CTE} SELECT * EXCLUDE (saved_at) FROM sightings"

FIRST_SEEN_PRODUCTS = f"""
WITH {_PARSED_PAGES_CTE}, {_PRODUCT_OCCURRENCES_CTE}
SELECT category, nm_id, page_path, position, name, brand, price, rating, n_reviews,
       count(*) OVER (PARTITION BY category, nm_id) AS n_sightings
FROM sightings WHERE nm_id != 0
QUALIFY row_number() OVER (PARTITION BY category, nm_id ORDER BY saved_at, page_path, position) = 1"""

PAGE_AUDIT = f"""
WITH {_PLAN_CTE}, {_PARSED_PAGES_CTE}
SELECT page_path, split_part(page_path, '/', 1) AS category, split_part(page_path, '/', 2) AS query_tag,
       page_path[-8:-6]::INT AS page_no, (SELECT min(plan_no) FROM plan WHERE folder = page_path[:-15]) AS plan_no,
       CASE WHEN items IS NULL THEN 'corrupt' WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS state,
       len(items)::INT AS n_products
FROM parsed"""

SELECTED_RESPONSES = f"""
WITH {_RESPONSES_CTE}
SELECT query_text, sort_order, page_no, n_responses, response_id, attempt, api_version, len(items)::INT AS n_products,
       [(item ->> 'id')::BIGINT FOR item IN items] AS product_ids
FROM (SELECT query_text, sort_order, page_no, count(*) AS n_responses FROM answers GROUP BY ALL)
LEFT JOIN chosen USING (query_text, sort_order, page_no)"""

MERGED_PAGES = f"""
WITH {_PLAN_CTE}, {_PARSED_PAGES_CTE}, {_RESPONSES_CTE}, {_REPAIRED_PAGES_CTE}
SELECT page_path, action, response_id, len(items)::INT AS n_products FROM repaired"""

SEARCH_CUTOFFS = f"""
WITH {_PLAN_CTE}, {_PARSED_PAGES_CTE}
SELECT plan_no, category, max(page_no) AS stop_page, max(stop_reason) AS stop_reason, sum(n_new)::BIGINT AS n_new
FROM ({_build_pagination_sql("parsed")}) GROUP BY ALL"""

COLLECTION_STATUS = f"""
WITH {_PLAN_CTE}, {_PARSED_PAGES_CTE}
SELECT *, bool_and(reason != 'nodata') OVER () AS complete FROM ({_build_status_sql("parsed")})"""

CATALOG = f"WITH {COLLECTED_CATALOG_CTE} SELECT * FROM collected"

STATUS_BEFORE_AND_AFTER_REPAIR = f"""
WITH {_PLAN_CTE}, {_PARSED_PAGES_CTE}, {_RESPONSES_CTE}, {_REPAIRED_PAGES_CTE}
SELECT category, stopped.n_products AS n_before, stopped.reason AS reason_before, resumed.n_products AS n_after,
       resumed.reason AS reason_after, bool_and(resumed.reason != 'nodata') OVER () AS complete
FROM ({_build_status_sql("parsed")}) stopped JOIN ({_build_status_sql("repaired")}) resumed USING (category)"""

_LISTING_FIELDS = "name brand subject_id price rating n_reviews n_photos colors n_colors supplier".split()
_CHANGED_FIELD_EXPRS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in _LISTING_FIELDS
)

CATALOG_CHANGES = f"""
WITH {_PLAN_CTE}, {_PARSED_PAGES_CTE}, {_RESPONSES_CTE}, {_REPAIRED_PAGES_CTE}
SELECT category, nm_id,
       CASE WHEN a.seq IS NULL THEN 'added' WHEN b.seq IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE change WHEN 'changed' THEN concat_ws(',', {_CHANGED_FIELD_EXPRS}) END AS "columns"
FROM (WITH {_build_collected_catalog_cte("parsed")} FROM collected) a
FULL JOIN (WITH {_build_collected_catalog_cte("repaired")} FROM collected) b USING (category, nm_id)
WHERE "columns" IS DISTINCT FROM ''
"""

PAGE_STORE_USAGE = """
SELECT split_part(page_path, '/', 1) AS category, count(DISTINCT split_part(page_path, '/', 2)) AS n_searches,
       count(*) AS n_pages, count(*) FILTER (body = '') AS n_empty, sum(strlen(body))::BIGINT AS n_bytes
FROM search_pages GROUP BY ALL"""
