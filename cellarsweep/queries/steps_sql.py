"""DuckDB reference queries for :mod:`cellarsweep.queries.steps`."""

from cellarsweep.queries.shared_sql import (
    DERIVED_TAGS,
    FIXED_STOP_TAGS,
    GROUP_MEMBERS,
    NORMALIZED_NAMES,
    REPAIRED_KEYS,
    with_rebuilt_keys,
    labelled_tags,
    merged_tags,
    to_utc,
    with_tag_lists,
)

READ_TABLE = f"SELECT * REPLACE ({to_utc('deleted_at')} AS deleted_at) FROM wine"

PROJECT_INPUTS = "SELECT id, winery_name, name, ws_name FROM wine"

FILTER_ID_RANGE = f"{PROJECT_INPUTS} WHERE id > 0"

FILTER_PENDING = f"{PROJECT_INPUTS} WHERE text_search IS NULL"

FLAG_BLANK = f"""
SELECT id, producer IS NULL AS winery_name_blank, product IS NULL AS name_blank,
       preferred IS NULL AS ws_name_blank
FROM {NORMALIZED_NAMES}
"""

FILTER_COMPLETE_KEYS = """
SELECT id, winery_name, ws_name, ws_url FROM wine WHERE winery_name || ws_name || ws_url IS NOT NULL
"""

FILTER_GROUP_SIZE = f"""
SELECT DISTINCT winery_name, ws_name, ws_url, group_size AS cnt
FROM {GROUP_MEMBERS} WHERE group_size BETWEEN 3 AND 100
"""

DUPLICATE_MEMBERS = (
    f"SELECT id, winery_name, ws_name, ws_url, group_size AS cnt FROM {GROUP_MEMBERS}"
)

COMPOSE_NAME = f"SELECT id, composed AS search_key FROM {NORMALIZED_NAMES}"

PREFER_OR_COMPOSE = (
    f"SELECT id, coalesce(preferred, composed) AS search_key FROM {NORMALIZED_NAMES}"
)

UNIQUE_OR_COMPOSE = f"SELECT id, after AS search_key FROM {with_rebuilt_keys('wine')}"

LABEL_SOURCE = f"SELECT id, source FROM {with_rebuilt_keys('wine')}"

_WITHOUT_STOP_TAGS = (
    f"(SELECT * FROM {labelled_tags('wine')} WHERE lower(tag) NOT IN {FIXED_STOP_TAGS})"
)
EXCLUDE_TAGS = f"SELECT id, tags FROM {with_tag_lists('wine', _WITHOUT_STOP_TAGS)}"

_DEDUPLICATED_TAGS = merged_tags("wine", stop_tags="('')")
DISTINCT_TAGS = f"SELECT id, tags FROM {with_tag_lists('wine', _DEDUPLICATED_TAGS)}"

MERGE_TAGS = f"SELECT id, tags FROM {DERIVED_TAGS}"

TAGS_TO_JSON = f"SELECT id, tags_json AS after FROM {DERIVED_TAGS}"

FIRST_MATCHES = f"""
SELECT id, winery_name, name FROM {NORMALIZED_NAMES}
WHERE id > 0 AND deleted_at IS NULL AND preferred IS NULL ORDER BY id LIMIT 100
"""

PREVIEW_CHANGES = f"SELECT id, source, before, after FROM {REPAIRED_KEYS}"

SPLIT_REJECTS = f"""
SELECT id, tags_json AS after, CASE WHEN length(tags_json) > 255 THEN 'too_long' END AS error
FROM {DERIVED_TAGS} WHERE id > 0 AND pairing IS NULL
"""

WRITE_UPDATES = f"""
SELECT id, CASE WHEN id > 0 THEN coalesce(text_search, preferred, composed) ELSE text_search END
           AS text_search
FROM {NORMALIZED_NAMES}
"""
