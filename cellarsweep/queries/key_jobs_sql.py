"""DuckDB reference queries for :mod:`cellarsweep.queries.key_jobs`."""

from cellarsweep.queries.shared_sql import (
    DERIVED_TAGS,
    GROUP_MEMBERS,
    NORMALIZED_NAMES,
    REBUILT_KEYS,
    REPAIRED_KEYS,
    cleaned_catalog,
    with_rebuilt_keys,
)

REBUILD_SEARCH_KEYS = f"SELECT id, source, before, after FROM {REBUILT_KEYS}"

REBUILD_SEARCH_KEYS_IGNORING_CASE = f"""
SELECT id, source, text_search AS before, after
FROM {with_rebuilt_keys("wine", compared="lower(preferred)")} WHERE id > 0
"""

PREVIEW_KEY_REBUILD = f"{REBUILD_SEARCH_KEYS} ORDER BY id LIMIT 10"

EXPORT_CHANGE_SET_CSV = REBUILD_SEARCH_KEYS

REPAIR_DUPLICATE_KEYS = f"SELECT id, source, before, after FROM {REPAIRED_KEYS}"

REPAIR_DUPLICATE_KEYS_BY_SIZE = f"""
SELECT id, group_size, before, after FROM {REPAIRED_KEYS} WHERE group_size BETWEEN 3 AND 100
"""

BACKFILL_SEARCH_KEYS = f"""
SELECT id, coalesce(preferred, composed) AS after FROM {NORMALIZED_NAMES} WHERE id > 0 AND text_search IS NULL
"""

BACKFILL_SEARCH_KEYS_BY_RANGE = f"""
SELECT id, worker_name, coalesce(preferred, composed) AS after
FROM {NORMALIZED_NAMES} JOIN worker_ranges ON start_id < id AND (id <= end_id OR end_id IS NULL)
WHERE text_search IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_id, worker_name) = 1
"""

REBUILD_KEYS_WITH_REJECTS = f"""
SELECT id,
       CASE WHEN after IS NULL THEN 'no_key' WHEN length(after) > 255 THEN 'too_long' END AS error,
       CASE WHEN length(after) <= 255 THEN after ELSE before END AS text_search
FROM {REBUILT_KEYS}
"""

RESUME_KEY_REBUILD = f"""
SELECT id, CASE WHEN id <= (SELECT max(id) // 2 FROM wine) THEN 1 ELSE 2 END AS run_no,
       after AS text_search
FROM {REBUILT_KEYS}
"""


def _call_summary_sql(call_no: int, selection_sql: str, is_run: bool) -> str:
    return f"""
    SELECT {call_no} AS call_no, count(*) AS selected, min(id) AS first_id, max(id) AS last_id,
           count(*) FILTER ({is_run} AND before IS DISTINCT FROM after) AS changed
    FROM (SELECT * FROM {selection_sql})"""


KEY_JOB_ENTRY_POINT = " UNION ALL ".join(
    [
        _call_summary_sql(1, f"{REPAIRED_KEYS} ORDER BY id LIMIT 1", is_run=False),
        _call_summary_sql(2, f"{REBUILT_KEYS} ORDER BY id LIMIT 10", is_run=False),
        _call_summary_sql(3, f"{REPAIRED_KEYS} WHERE group_size <= 2", is_run=True),
        _call_summary_sql(
            4,
            f"{REPAIRED_KEYS} WHERE group_size >= 3 ORDER BY id LIMIT 1000",
            is_run=True,
        ),
        _call_summary_sql(5, REBUILT_KEYS, is_run=True),
    ]
)

CLEAN_CATALOG = cleaned_catalog("wine")

UPDATE_CATALOG_IN_DATABASE = f"""
SELECT id, ws_name, CASE WHEN id > 0 THEN after ELSE text_search END AS text_search,
       CASE WHEN id > 0 THEN coalesce(pairing, tags_json) ELSE pairing END AS pairing
FROM {DERIVED_TAGS} LEFT JOIN ({REBUILD_SEARCH_KEYS}) USING (id)
"""


def _job_metrics_sql(
    job_name: str, scan_filter: str, changes_sql: str, duplicate_count_sql: str = "NULL"
) -> str:
    return f"""
    SELECT '{job_name}' AS job,
           (SELECT count(*) FROM wine WHERE id > 0 AND {scan_filter}) AS scanned,
           count(*) FILTER (after IS NULL OR length(after) <= 255) AS updated,
           count(*) FILTER (length(after) > 255) AS failed,
           (SELECT coalesce(max(id), 0) FROM wine WHERE id > 0 AND {scan_filter}) AS last_id,
           ({duplicate_count_sql})::BIGINT AS duplicate_keys
    FROM ({changes_sql})"""


_DUPLICATE_NAMES = (
    "SELECT 1 FROM wine WHERE ws_name <> '' GROUP BY ws_name HAVING count(*) > 1"
)
_BACKFILLED_TAGS = (
    f"SELECT tags_json AS after FROM {DERIVED_TAGS} WHERE id > 0 AND pairing IS NULL"
)

RUN_SUMMARY = " UNION ALL ".join(
    [
        _job_metrics_sql(
            "rebuild_search_keys",
            "true",
            REBUILT_KEYS,
            f"SELECT count(*) FROM ({_DUPLICATE_NAMES})",
        ),
        _job_metrics_sql(
            "repair_duplicate_keys",
            "true",
            REPAIRED_KEYS,
            f"SELECT count(DISTINCT group_id) FROM {GROUP_MEMBERS}",
        ),
        _job_metrics_sql(
            "backfill_search_keys", "text_search IS NULL", BACKFILL_SEARCH_KEYS
        ),
        _job_metrics_sql("backfill_tags", "pairing IS NULL", _BACKFILLED_TAGS),
    ]
)
