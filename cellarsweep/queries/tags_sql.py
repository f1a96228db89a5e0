"""DuckDB SQL equivalents of the queries in :mod:`cellarsweep.queries.tags`."""

from cellarsweep.queries.shared_sql import (
    DERIVED_TAGS,
    EDITED_LABELS,
    EDITED_STOP_TAGS,
    EDITED_TAGS,
    FIXED_LABELS,
    FIXED_STOP_TAGS,
    PRODUCTS,
    WHITESPACE_PATTERN,
    USABLE_ENTRIES,
    merged_tags,
    split_tag_list,
    source_tags,
    with_tag_lists,
)

_PENDING = f"(SELECT * FROM {DERIVED_TAGS} WHERE id > 0 AND pairing IS NULL)"
_WINE_TAGS = f"(SELECT DISTINCT id, lower(tag) AS tag FROM {source_tags('wine')})"

BACKFILL_TAGS = f"SELECT id, tags_json AS after FROM {_PENDING}"

RESUME_TAG_BACKFILL = f"""
SELECT id, tags_json AS pairing,
       CASE WHEN is_early AND tags_json IS NULL THEN 2 ELSE 1 END AS visits,
       CASE WHEN is_early AND tags_json IS NOT NULL THEN 1 ELSE 2 END AS last_run
FROM (SELECT *, id <= (SELECT max(id) // 2 FROM wine) AS is_early FROM {_PENDING})
"""

SAMPLE_TAG_MERGES = f"""
SELECT id, vv_parings, ws_paring, tags, tags_json AS after FROM {_PENDING} ORDER BY id LIMIT 3
"""

REBUILD_TAGS_WITH_VOCABULARY = f"""
SELECT id, tags, tags_json AS after FROM {with_tag_lists(PRODUCTS, EDITED_TAGS)}
"""

PUBLISH_TAG_TABLE = f"""
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY place))::INT AS pos, tag,
       CASE WHEN in_vv AND in_ws THEN 'both' WHEN in_vv THEN 'vv' ELSE 'ws' END AS origin
FROM {EDITED_TAGS}
"""

SPLIT_TOP_LEVEL = f"""
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY piece_no))::INT AS pos,
       regexp_replace(piece, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS tag, unclosed
FROM {split_tag_list("wine")} WHERE tag <> ''
"""

TAG_SOURCE_AGREEMENT = f"""
SELECT lower(tag) AS tag, count(*) FILTER (in_vv) AS vv_wines, count(*) FILTER (in_ws) AS ws_wines,
       count(*) FILTER (in_vv AND in_ws) AS both_wines,
       count(*) FILTER (in_ws AND has_vv) AS comparable_wines,
       both_wines / nullif(comparable_wines, 0) AS confirm_rate
FROM (SELECT *, bool_or(in_vv) OVER (PARTITION BY id) AS has_vv FROM {EDITED_TAGS})
GROUP BY lower(tag)
"""

TAG_COOCCURRENCE = f"""
WITH mentions AS (
    SELECT id, lower(tag) AS tag, count(*) OVER (PARTITION BY lower(tag)) AS reach
    FROM {EDITED_TAGS})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS wines,
       count(*) * (SELECT count(DISTINCT id) FROM mentions) / (a.reach * b.reach) AS lift
FROM mentions a JOIN mentions b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.reach, b.reach HAVING count(*) >= 5
"""

AUDIT_STORED_PAIRINGS = rf"""
WITH parsed AS (
    SELECT id, tags, CASE WHEN NOT regexp_matches(pairing, ',\s*\]\s*$')
                          THEN try_cast(pairing AS JSON) END AS document
    FROM {DERIVED_TAGS} WHERE pairing IS NOT NULL),
decoded AS (
    SELECT id, tags,
           CASE WHEN json_type(document) = 'ARRAY'
                 AND list_has_all(['VARCHAR'], json_type(document, '$[*]'))
                THEN json_extract_string(document, '$[*]') END AS listed,
           list_transform(tags, lambda tag: lower(tag)) AS fresh,
           list_distinct(list_transform(listed, lambda tag: lower(tag))) AS kept
    FROM parsed)
SELECT id,
       CASE WHEN listed IS NULL THEN 'invalid' WHEN listed = tags THEN 'current' ELSE 'stale' END
           AS status,
       CASE WHEN listed IS NOT NULL
            THEN len(list_filter(fresh, lambda tag: NOT list_contains(kept, tag))) END::INT
           AS missing,
       len(list_filter(kept, lambda tag: NOT list_contains(fresh, tag)))::INT AS extra
FROM decoded
"""

CANONICALIZE_TAGS = f"""
SELECT tag, coalesce(label, tag) AS label,
       lower(coalesce(label, tag)) IN {FIXED_STOP_TAGS} AS excluded, uses
FROM (SELECT tag, count(*) AS uses FROM {source_tags("wine")} GROUP BY tag)
LEFT JOIN {FIXED_LABELS} ON lower(tag) = synonym
"""

AUDIT_VOCABULARY = f"""
WITH active AS {EDITED_LABELS},
reach AS (SELECT tag, count(*) AS wines FROM {_WINE_TAGS} GROUP BY tag)
SELECT entry_id,
       CASE WHEN entry_id NOT IN (SELECT entry_id FROM {USABLE_ENTRIES}) THEN 'blank'
            WHEN active.synonym IS NULL THEN 'shadowed'
            WHEN lower(active.label) IN {EDITED_STOP_TAGS} THEN 'stopped'
            WHEN lower(active.label) IN (SELECT synonym FROM active WHERE synonym <> lower(label))
                THEN 'chained'
            ELSE 'ok' END AS status,
       coalesce(wines, 0) AS wines
FROM tag_synonyms LEFT JOIN active USING (entry_id) LEFT JOIN reach ON tag = active.synonym
"""

VOCABULARY_CHANGE_IMPACT = f"""
SELECT tag, count(*) FILTER (was AND will_be) AS kept, count(*) FILTER (was IS NULL) AS gained,
       count(*) FILTER (will_be IS NULL) AS lost
FROM (SELECT id, lower(tag) AS tag, true AS was FROM {merged_tags(PRODUCTS)})
FULL JOIN (SELECT id, lower(tag) AS tag, true AS will_be FROM {EDITED_TAGS}) USING (id, tag)
GROUP BY tag
"""

RESOLVE_SYNONYM_CHAINS = f"""
WITH RECURSIVE steps AS (
    SELECT synonym, lower(label) AS label FROM {EDITED_LABELS} WHERE synonym <> lower(label)),
walks AS (
    SELECT synonym AS tag, label AS reached, 1 AS taken FROM steps
    UNION ALL
    SELECT tag, label, taken + 1 FROM walks JOIN steps ON reached = synonym
    WHERE taken <= (SELECT count(*) FROM steps)),
ends AS (
    SELECT tag, arg_max(reached, taken) AS reached, max(taken) AS taken,
           max(taken) > (SELECT count(*) FROM steps) AS cyclic
    FROM walks GROUP BY tag)
SELECT id, tag, CASE WHEN NOT cyclic THEN reached END AS final_tag,
       CASE WHEN NOT cyclic THEN taken END AS hops, cyclic
FROM {_WINE_TAGS} JOIN ends USING (tag) WHERE taken > 1
"""
