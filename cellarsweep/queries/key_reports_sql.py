"""DuckDB reference queries for :mod:`cellarsweep.queries.key_reports`."""

from cellarsweep.queries.shared_sql import (
    REBUILT_KEYS,
    normalize_text,
    with_rebuilt_keys,
    clean_whitespace,
)

REBUILD_IMPACT = f"""
SELECT source,
       CASE WHEN before IS NOT DISTINCT FROM after THEN 'unchanged'
            WHEN before IS NULL THEN 'filled'
            WHEN after IS NULL THEN 'erased'
            WHEN {normalize_text("before")} = {normalize_text("after")} THEN 'respelled'
            ELSE 'replaced' END AS change,
       count(*) AS row_count, count(deleted_at) AS deleted_rows, min(id) AS first_id
FROM {REBUILT_KEYS} GROUP BY ALL
"""

SEARCH_KEY_COLLISIONS = f"""
SELECT after AS search_key, count(*) AS row_count,
       count(*) FILTER (source = 'ws_name') AS preferred_rows,
       count(DISTINCT producer) AS producers, min(id) AS first_id
FROM {REBUILT_KEYS} WHERE after IS NOT NULL GROUP BY after HAVING count(*) > 1
"""

_KEY_RULES = {
    "stored": "text_search",
    "prefer": "coalesce(preferred, composed)",
    "unique": "after",
    "compose": "composed",
}

COMPARE_KEY_RULES = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS key_rule, coalesce(sum(holders), 0)::BIGINT AS keyed_rows,
           count(*) AS distinct_keys,
           coalesce(sum(holders) FILTER (holders > 1), 0)::BIGINT AS colliding_rows,
           coalesce(max(holders), 0) AS largest_group
    FROM (SELECT count(*) AS holders FROM {REBUILT_KEYS} WHERE {key_expr} IS NOT NULL GROUP BY {key_expr})"""
    for rule, key_expr in _KEY_RULES.items()
)

_NULLS_AS_TEXT = """(
    SELECT id, coalesce(winery_name, 'None') AS winery_name, coalesce(name, 'None') AS name, ws_name
    FROM wine)"""

REBUILD_SEARCH_KEYS_LEGACY_NULLS = f"""
SELECT id, legacy.after, legacy.after IS DISTINCT FROM today.after AS differs
FROM {with_rebuilt_keys(_NULLS_AS_TEXT)} legacy JOIN {REBUILT_KEYS} today USING (id)
"""

REPAIR_NULL_ARTIFACT_KEYS = f"""
SELECT id, before, after FROM {REBUILT_KEYS}
WHERE (winery_name IS NULL OR name IS NULL) AND contains(' ' || {clean_whitespace("before")} || ' ', ' None ')
"""

_NORMALIZED_LOOKUPS = f"""(
    SELECT DISTINCT lookup_id, {normalize_text("query_text")} AS text FROM search_lookups
    WHERE text IS NOT NULL)"""

LOOKUP_HIT_RATE = " UNION ALL ".join(
    f"""
    SELECT '{key_set}' AS key_set, count(*) AS lookups, count(*) FILTER (hits IS NULL) AS no_hit,
           count(*) FILTER (hits = 1) AS one_hit, count(*) FILTER (hits > 1) AS many_hits
    FROM {_NORMALIZED_LOOKUPS} LEFT JOIN (
        SELECT {normalize_text(key_column)} AS text, count(*) AS hits
        FROM {REBUILT_KEYS} WHERE deleted_at IS NULL GROUP BY ALL) USING (text)"""
    for key_set, key_column in (("stored", "before"), ("rebuilt", "after"))
)

SEARCH_KEYS_BY_WORDS = f"""
WITH asked AS (
    SELECT lookup_id, unnest(words) AS word, len(words) AS asked_words
    FROM (SELECT lookup_id, list_distinct(string_split(text, ' ')) AS words FROM {_NORMALIZED_LOOKUPS})),
offered AS (
    SELECT id, unnest(words) AS word, len(words) AS key_words
    FROM (SELECT id, list_distinct(string_split(lower(after), ' ')) AS words
          FROM {REBUILT_KEYS} WHERE deleted_at IS NULL)),
hits AS (
    SELECT lookup_id, id, key_words FROM asked JOIN offered USING (word)
    GROUP BY lookup_id, id, key_words, asked_words HAVING count(*) = asked_words)
SELECT lookup_id, count(id) AS matches, first(id ORDER BY key_words, id) AS best_id
FROM {_NORMALIZED_LOOKUPS} LEFT JOIN hits USING (lookup_id) GROUP BY lookup_id
"""
