"""DuckDB SQL equivalents of the queries in :mod:`cellarsweep.queries.updates`."""

from cellarsweep.plans.wine import TEXT_COLUMNS
from cellarsweep.queries.shared_sql import (
    CURRENT_ROWS,
    EVENTS,
    NORMALIZED_NAMES,
    REBUILT_KEYS,
    cleaned_catalog,
    with_derived_tags,
    filled,
    with_rebuilt_keys,
    with_normalized_names,
    to_utc,
)

MERGE_FEED = f"""
WITH compared AS (
    SELECT now.* EXCLUDE (text_search, pairing), was.text_search, was.pairing,
           was.id IS NULL AS is_new,
           (now.winery_name, now.name, now.ws_name)
               IS NOT DISTINCT FROM (was.winery_name, was.name, was.ws_name) AS same_names,
           (now.vv_parings, now.ws_paring)
               IS NOT DISTINCT FROM (was.vv_parings, was.ws_paring) AS same_tags,
           (now.ws_url, now.deleted_at)
               IS NOT DISTINCT FROM (was.ws_url, was.deleted_at) AS same_rest
    FROM {CURRENT_ROWS} now LEFT JOIN wine was ON now.id = was.id)
SELECT id, winery_name, name, ws_name, ws_url, {to_utc("deleted_at")} AS deleted_at,
       CASE WHEN same_names THEN text_search END AS text_search, vv_parings, ws_paring,
       CASE WHEN same_tags THEN pairing END AS pairing,
       CASE WHEN is_new THEN 'inserted'
            WHEN same_names AND same_tags AND same_rest THEN 'unchanged'
            ELSE 'updated' END AS action
FROM compared
"""

REFRESH_CATALOG = cleaned_catalog(f"({MERGE_FEED})")

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN was.{name} IS DISTINCT FROM now.{name} THEN '{name}' END"
    for name in TEXT_COLUMNS
)
DIFF_CATALOG_VERSIONS = f"""
SELECT * FROM (
    SELECT coalesce(now.id, was.id) AS id,
           CASE WHEN was.id IS NULL THEN 'added' WHEN now.id IS NULL THEN 'removed'
                ELSE 'changed' END AS action,
           CASE WHEN was.id = now.id THEN list_sort(list_distinct([{_CHANGED_COLUMN_EXPRS}]))
                ELSE [] END AS changed_columns,
           {", ".join(f"now.{name}" for name in TEXT_COLUMNS)}
    FROM (SELECT * FROM wine WHERE deleted_at IS NULL) was
    FULL JOIN (SELECT * FROM ({REFRESH_CATALOG}) WHERE deleted_at IS NULL) now ON now.id = was.id)
WHERE action <> 'changed' OR len(changed_columns) > 0
"""

INCREMENTAL_KEY_REBUILD = f"""
SELECT now.id,
       CASE WHEN was.id IS NULL THEN 'new'
            WHEN now.event_id IS NOT NULL THEN 'own_event'
            ELSE 'other_row' END AS cause,
       was.after AS before, now.after
FROM {with_rebuilt_keys(CURRENT_ROWS)} now LEFT JOIN {REBUILT_KEYS} was ON now.id = was.id
WHERE now.id > 0 AND (was.id IS NULL OR was.after IS DISTINCT FROM now.after)
"""

SEARCH_KEY_HISTORY = f"""
WITH marked AS (
    SELECT id, {to_utc("changed_at")} AS changed_at, event_id,
           coalesce(preferred, composed) AS search_key,
           row_number() OVER in_order = 1
               OR lag(search_key) OVER in_order IS DISTINCT FROM search_key AS opens
    FROM {with_normalized_names(EVENTS)} WINDOW in_order AS (PARTITION BY id ORDER BY changed_at, event_id)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY changed_at, event_id) AS version
    FROM marked)
SELECT id, version::BIGINT AS version, search_key, count(*) AS events,
       min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to
FROM numbered GROUP BY id, version, search_key
"""

APPLY_UPDATES = """
WITH winners AS (
    SELECT * FROM wine_edits
    QUALIFY row_number() OVER (
        PARTITION BY id, target_column ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1)
SELECT wine.id,
       CASE WHEN to_key.edit_id IS NULL THEN text_search ELSE to_key.new_value END AS text_search,
       CASE WHEN to_tags.edit_id IS NULL THEN pairing ELSE to_tags.new_value END AS pairing,
       (to_key.edit_id IS NOT NULL)::INT + (to_tags.edit_id IS NOT NULL)::INT AS edited_columns
FROM wine
LEFT JOIN winners to_key ON to_key.id = wine.id AND to_key.target_column = 'text_search'
LEFT JOIN winners to_tags ON to_tags.id = wine.id AND to_tags.target_column = 'pairing'
"""

APPLY_UPDATES_IF_CURRENT = """
WITH RECURSIVE turns AS (
    SELECT edit_id, id, target_column, old_value, new_value,
           CASE target_column WHEN 'pairing' THEN pairing ELSE text_search END AS at_first,
           row_number() OVER (
               PARTITION BY id, target_column ORDER BY edited_at NULLS FIRST, edit_id) AS turn
    FROM wine_edits JOIN wine USING (id) WHERE target_column IN ('text_search', 'pairing')),
states AS (
    SELECT id, target_column, 0::BIGINT AS turn, NULL::BIGINT AS edit_id, NULL::VARCHAR AS status,
           at_first AS value_after
    FROM turns WHERE turn = 1
    UNION ALL
    SELECT id, target_column, turns.turn, turns.edit_id,
           CASE WHEN old_value IS DISTINCT FROM value_after THEN 'conflict' ELSE 'applied' END,
           CASE WHEN old_value IS DISTINCT FROM value_after THEN value_after ELSE new_value END
    FROM states JOIN turns USING (id, target_column) WHERE turns.turn = states.turn + 1)
SELECT edit_id, coalesce(status, 'invalid') AS status, value_after
FROM wine_edits LEFT JOIN states USING (edit_id)
"""

_FIELDS = ("winery_name", "name", "ws_name", "ws_url", "vv_parings", "ws_paring")
_FIELD_VALUES = ", ".join(
    f"json_extract_string(document, '$.{name}') AS {name}" for name in _FIELDS
)
_ANY_BAD_TYPE = " OR ".join(
    f"json_type(document, '$.{name}') NOT IN ('VARCHAR', 'NULL')" for name in _FIELDS
)
_PARSED_LINES = f"""(
    SELECT line_id, {_FIELD_VALUES},
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN {_ANY_BAD_TYPE} THEN 'bad_type'
                WHEN {filled("concat(winery_name, name, ws_name)")} IS NULL THEN 'no_name'
                ELSE 'ok' END AS status
    FROM (SELECT line_id, try_cast(payload AS JSON) AS document FROM wine_import))"""

IMPORT_CATALOG_LINES = f"""
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN coalesce(preferred, composed) END AS text_search,
       CASE WHEN status = 'ok' THEN tags_json END AS pairing
FROM {with_derived_tags(_PARSED_LINES, "line_id")}
"""

MATCH_IMPORTS_TO_CATALOG = f"""
WITH line AS (SELECT * FROM {with_normalized_names(_PARSED_LINES)} WHERE status = 'ok'),
known AS {NORMALIZED_NAMES},
hits AS (
    SELECT line_id, 1 AS priority, 'composed_name' AS rule, id
    FROM line JOIN known ON lower(line.composed) = lower(known.composed)
    WHERE line.producer || line.product || known.producer || known.product IS NOT NULL
    UNION ALL
    SELECT line_id, 2, 'ws_url', id FROM line JOIN known USING (ws_url)
    WHERE {filled("ws_url")} IS NOT NULL
    UNION ALL
    SELECT line_id, 3, 'ws_name', id
    FROM line JOIN known ON lower(line.preferred) = lower(known.preferred)),
best AS (SELECT * FROM hits QUALIFY priority = min(priority) OVER (PARTITION BY line_id))
SELECT line_id, coalesce(rule, 'none') AS matched_on, count(id) AS candidates, min(id) AS wine_id
FROM line LEFT JOIN best USING (line_id) GROUP BY line_id, rule
"""
