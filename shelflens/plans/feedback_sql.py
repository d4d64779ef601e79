"""DuckDB SQL equivalents of the queries in ``plans.feedback``."""

from shelflens.plans.inputs_sql import build_strip_sql

_PARSED_LINES_CTE = """
documents_by_line AS (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM feedback_lines),
identified AS (
    SELECT *, CASE WHEN json_type(doc, '$.nmId') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(doc ->> '$.nmId' AS BIGINT) END AS nm_id
    FROM documents_by_line)"""


def build_matched_lines_cte(catalog: str) -> str:
    """Build the CTEs ending in ``valid``, which holds the dump's valid reviews of the products in ``catalog``."""
    return rf"""{_PARSED_LINES_CTE},
matched AS (
    SELECT line_id, nm_id, category,
           list_filter([
               CASE json_type(score)
                   WHEN 'BOOLEAN' THEN score::BOOLEAN::DOUBLE
                   WHEN 'VARCHAR' THEN try_cast(regexp_extract(score ->> '$', '^\s*([+-]?[0-9]+)\s*$', 1) AS DOUBLE)
                   ELSE trunc(try_cast(score::VARCHAR AS DOUBLE)) END
               FOR score IN json_extract(doc, ['$.productValuation', '$.valuation', '$.mark', '$.rating'])
           ], lambda number: number BETWEEN 1 AND 5)[1]::INT AS mark,
           doc ->> '$.color' AS color, {build_strip_sql("doc ->> '$.text'")} AS text, doc ->> '$.answer' AS answer
    FROM identified JOIN (SELECT nm_id, arg_max(category, seq) AS category FROM {catalog} GROUP BY ALL) USING (nm_id)),
valid AS (SELECT * FROM matched WHERE mark IS NOT NULL AND text != '')"""


VALID_REVIEWS = f"WITH {build_matched_lines_cte('listings')} SELECT * FROM valid"

SAMPLING_FUNNEL = f"""
WITH {build_matched_lines_cte("listings")}
SELECT mark, (SELECT count(*) FROM matched) AS n_matched, count(line_id) AS n_valid,
       least(count(line_id), 20000) AS n_sampled
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS mark) LEFT JOIN valid USING (mark) GROUP BY mark"""

_KEY_FLAG_SUBQUERY = r"""(SELECT *, regexp_matches(line, '"nmId"[\t-\r ]*:[\t-\r ]*[0-9]') AS keyed FROM identified)"""

LINES_PER_FILE = f"""
WITH {_PARSED_LINES_CTE}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT keyed) AS n_no_key,
       count(*) FILTER (keyed AND nm_id IS NULL) AS n_malformed, count(nm_id) FILTER (keyed) AS n_landed,
       count(DISTINCT nm_id) FILTER (keyed) AS n_products
FROM {_KEY_FLAG_SUBQUERY} GROUP BY file_name"""

MALFORMED_LINES = f"""
WITH {_PARSED_LINES_CTE}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
       if(keyed, 'malformed', 'no_key') AS status, length(line)::INT AS n_chars
FROM {_KEY_FLAG_SUBQUERY} QUALIFY NOT keyed OR nm_id IS NULL"""

EXPORTED_REVIEWS = (
    "SELECT review_id, nm_id, category, mark, color, text, answer FROM reviews"
)
