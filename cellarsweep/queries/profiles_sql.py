"""DuckDB reference queries for the exact results in :mod:`cellarsweep.queries.profiles`."""

from cellarsweep.plans.wine import TEXT_COLUMNS
from cellarsweep.queries.shared_sql import clean_whitespace

NORMALIZE_WHITESPACE = f"""
SELECT id, producer AS winery_name, product AS name, preferred AS ws_name,
       (producer, product, preferred) IS DISTINCT FROM (raw.winery_name, raw.name, raw.ws_name)
           AS changed
FROM (SELECT *, {clean_whitespace("winery_name")} AS producer, {clean_whitespace("name")} AS product,
             {clean_whitespace("ws_name")} AS preferred
      FROM wine) raw
"""

PROFILE_BLANKS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) FILTER (raw IS NULL) AS nulls,
           count(*) FILTER (raw = '') AS empties,
           count(*) FILTER (raw <> '' AND tidied = '') AS spaces_only,
           count(*) FILTER (tidied <> '' AND tidied <> raw) AS untidy,
           count(*) FILTER (tidied <> '' AND tidied = raw) AS clean
    FROM (SELECT {column} AS raw, {clean_whitespace(column)} AS tidied FROM wine)"""
    for column in TEXT_COLUMNS
)

READ_ID_RANGES = """
WITH covered AS (
    SELECT worker_name, id, text_search, pairing, count(*) OVER (PARTITION BY id) AS ranges
    FROM wine LEFT JOIN worker_ranges ON start_id < id AND (id <= end_id OR end_id IS NULL))
SELECT workers.worker_name, count(id) AS row_count,
       count(id) FILTER (text_search IS NULL) AS pending_keys,
       count(id) FILTER (pairing IS NULL) AS pending_tags,
       count(id) FILTER (ranges > 1) AS shared_rows, min(id) AS first_id, max(id) AS last_id
FROM (SELECT worker_name FROM worker_ranges UNION ALL SELECT NULL) workers
LEFT JOIN covered ON covered.worker_name IS NOT DISTINCT FROM workers.worker_name
GROUP BY workers.worker_name
"""

PLAN_ID_RANGES = """
SELECT range_no, lag(max(id), 1, 0) OVER in_order AS start_id,
       CASE WHEN lead(range_no) OVER in_order IS NOT NULL THEN max(id) END AS end_id,
       count(*) AS pending_rows
FROM (SELECT id, (4 * (row_number() OVER (ORDER BY id) - 1) // count(*) OVER () + 1)::INT
                 AS range_no
      FROM wine WHERE id > 0 AND text_search IS NULL)
GROUP BY range_no WINDOW in_order AS (ORDER BY range_no)
"""
