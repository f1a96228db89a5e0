"""DuckDB SQL batch equivalents of the final results of :mod:`cellarsweep.queries.streams`."""

from cellarsweep.queries.shared_sql import (
    CURRENT_ROWS,
    DERIVED_TAGS,
    EVENTS,
    KNOWN_TAGS,
    REBUILT_KEYS,
    with_derived_tags,
    filled,
    source_tags,
    to_utc,
)

STREAM_BACKFILL = f"""
SELECT id, coalesce(text_search, preferred, composed) AS text_search,
       coalesce(pairing, tags_json) AS pairing
FROM {DERIVED_TAGS} WHERE id > 0
UNION ALL SELECT id, text_search, pairing FROM wine WHERE id <= 0
"""

STREAM_REBUILD_SEARCH_KEYS = f"SELECT id, source, after FROM {REBUILT_KEYS}"

STREAM_MERGE_FEED = f"""
SELECT id, event_id, {to_utc("deleted_at")} AS deleted_at,
       CASE WHEN event_id IS NULL THEN text_search ELSE coalesce(preferred, composed) END
           AS text_search,
       CASE WHEN event_id IS NULL THEN pairing ELSE tags_json END AS pairing
FROM {with_derived_tags(CURRENT_ROWS)}
"""

STREAM_DUPLICATE_GROUPS = f"""
SELECT winery_name, ws_name, ws_url, count(winery_name || ws_name || ws_url) AS cnt
FROM {CURRENT_ROWS} GROUP BY ALL HAVING cnt > 1
"""

STREAM_FLAG_DUPLICATE_ARRIVALS = f"""
SELECT event_id, id, ws_name, holders, first_holder
FROM {EVENTS} ANTI JOIN wine USING (id, ws_name)
JOIN (SELECT ws_name, count(*) AS holders, min(id) AS first_holder FROM wine GROUP BY ws_name)
    USING (ws_name)
WHERE {filled("ws_name")} IS NOT NULL
"""

STREAM_DAILY_QUALITY = f"""
SELECT {to_utc("changed_at")}::DATE AS change_date, count(*) AS events,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_events,
       count(*) FILTER (preferred IS NULL) AS blank_ws_names,
       count(*) FILTER (preferred IS NULL AND composed IS NULL) AS keyless,
       count(*) FILTER (tags_json IS NULL) AS tagless
FROM {with_derived_tags(EVENTS, "event_id")} GROUP BY change_date
"""

STREAM_UNMAPPED_TAGS = f"""
SELECT lower(tag) AS tag, count(DISTINCT event_id) AS events,
       min({to_utc("changed_at")}) AS first_seen, max({to_utc("changed_at")}) AS last_seen
FROM {EVENTS} JOIN {source_tags(EVENTS, "event_id")} USING (event_id)
WHERE lower(tag) NOT IN {KNOWN_TAGS} GROUP BY lower(tag)
"""
