"""DuckDB SQL reference queries for :mod:`cellarsweep.queries.duplicates`."""

from cellarsweep.queries.shared_sql import (
    GROUP_MEMBERS,
    NORMALIZED_NAMES,
    filled,
    merged_tags,
)

DUPLICATE_GROUPS = f"SELECT DISTINCT winery_name, ws_name, ws_url, group_size AS cnt FROM {GROUP_MEMBERS}"

DUPLICATE_VALUES = """
SELECT ws_name, count(*) AS cnt FROM wine WHERE ws_name <> '' GROUP BY ALL HAVING cnt > 1
"""

FLAG_DUPLICATE_VALUES = f"""
SELECT doc_id, count(nullif(text, '')) OVER (PARTITION BY text) > 1 AS is_dup,
       count(tidied) OVER (PARTITION BY tidied) > 1 AS is_dup_tidied
FROM (SELECT doc_id, text, {filled("text")} AS tidied FROM documents)
"""

DUPLICATE_GROUP_SIZES = f"""
SELECT group_size, count(DISTINCT group_id) AS group_count, count(*) AS member_rows,
       count(*) FILTER (unresolved) AS unresolved_rows,
       group_count - count(DISTINCT group_id) FILTER (unresolved) AS resolved_groups
FROM (SELECT *, count(composed) OVER (PARTITION BY group_id, composed) <> 1 AS unresolved
      FROM {GROUP_MEMBERS})
GROUP BY group_size
"""

SOFT_DELETE_DUPLICATES = f"""
SELECT id, count(deleted_at) OVER same AS deleted_sharers, composed AS key_now,
       preferred AS key_if_purged
FROM {NORMALIZED_NAMES} WHERE preferred IS NOT NULL
WINDOW same AS (PARTITION BY ws_name)
QUALIFY id > 0 AND deleted_at IS NULL AND deleted_sharers > 0
    AND deleted_sharers = count(*) OVER same - 1
"""

CONFLICTING_SOURCE_URLS = f"""
SELECT ws_url, count(*) AS row_count, count(DISTINCT lower(producer)) AS producers,
       count(DISTINCT lower(preferred)) AS ws_names,
       first(lower(producer) ORDER BY producer_rows DESC, lower(producer)) AS main_producer
FROM (SELECT *, count(producer) OVER (PARTITION BY ws_url, lower(producer)) AS producer_rows
      FROM {NORMALIZED_NAMES} WHERE {filled("ws_url")} IS NOT NULL)
GROUP BY ws_url HAVING producers > 1 OR ws_names > 1
"""

NEAR_DUPLICATE_NAMES = f"""
WITH postings AS (
    SELECT id, unnest(words) AS word, len(words) AS size
    FROM (SELECT min(id) AS id, list_distinct(string_split(lower(composed), ' ')) AS words
          FROM {NORMALIZED_NAMES} GROUP BY lower(composed)))
SELECT a.id AS left_id, b.id AS right_id, count(*) / (a.size + b.size - count(*)) AS similarity
FROM postings a JOIN postings b ON a.word = b.word AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.8
"""

MERGE_DUPLICATE_GROUPS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY deleted_at IS NOT NULL, id) AS turn
    FROM {GROUP_MEMBERS}),
first_mentions AS (
    SELECT group_id, turn, place, tag FROM ranked JOIN {merged_tags("wine")} USING (id)
    QUALIFY row_number() OVER (PARTITION BY group_id, lower(tag) ORDER BY turn, place) = 1),
lists AS (SELECT group_id, list(tag ORDER BY turn, place) AS tags FROM first_mentions GROUP BY ALL)
SELECT arg_min(id, turn) AS survivor_id, count(*) AS members,
       count(*) FILTER (deleted_at IS NULL) AS live_members, arg_min(product, turn) AS name,
       coalesce(any_value(tags), []) AS tags
FROM ranked LEFT JOIN lists USING (group_id) GROUP BY group_id
"""
