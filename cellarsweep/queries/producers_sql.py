"""DuckDB reference queries for :mod:`cellarsweep.queries.producers`."""

from cellarsweep.queries.shared_sql import (
    EDITED_TAGS,
    GROUP_MEMBERS,
    NORMALIZED_NAMES,
    with_rebuilt_keys,
)

PRODUCER_QUALITY = f"""
SELECT coalesce(lower(producer), '') AS producer, count(*) AS row_count,
       count(deleted_at) AS deleted_rows,
       count(*) FILTER (preferred IS NULL) AS blank_ws_names,
       count(preferred) FILTER (sharers > 1) AS shared_ws_names,
       count(*) FILTER (id IN (SELECT id FROM {GROUP_MEMBERS})) AS group_members,
       count(*) FILTER (text_search IS NULL) AS pending_keys,
       count(*) FILTER (pairing IS NULL) AS pending_tags
FROM {with_rebuilt_keys("wine")} GROUP BY 1
"""

PRODUCER_TOP_TAGS = f"""
WITH mentions AS (
    SELECT lower(producer) AS producer, lower(tag) AS tag,
           count(DISTINCT id) OVER (PARTITION BY lower(producer)) AS tagged_rows
    FROM {NORMALIZED_NAMES} JOIN {EDITED_TAGS} USING (id) WHERE producer IS NOT NULL)
SELECT producer,
       (row_number() OVER (PARTITION BY producer ORDER BY count(*) DESC, tag))::INT AS place,
       tag, count(*) AS wines, count(*) / tagged_rows AS share
FROM mentions GROUP BY producer, tag, tagged_rows QUALIFY place <= 3
"""

INFER_MISSING_PRODUCERS = f"""
WITH orphans AS (SELECT * FROM {NORMALIZED_NAMES} WHERE producer IS NULL),
texts AS (
    SELECT id, 'ws_name' AS found_in, lower(preferred) AS text FROM orphans
    UNION ALL SELECT id, 'name', lower(product) FROM orphans),
best AS (
    SELECT id, producer, found_in
    FROM texts JOIN (SELECT DISTINCT lower(producer) AS producer FROM {NORMALIZED_NAMES})
      ON starts_with(text || ' ', producer || ' ')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY found_in DESC, length(producer) DESC) = 1)
SELECT id, best.producer, found_in FROM orphans LEFT JOIN best USING (id)
"""
