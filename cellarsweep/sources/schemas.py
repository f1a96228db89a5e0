"""Schemas of the input tables. Column names match their spelling in the database."""

CATALOG = """
    id BIGINT, winery_name STRING, name STRING, ws_name STRING, ws_url STRING,
    deleted_at TIMESTAMP, text_search STRING, vv_parings STRING, ws_paring STRING, pairing STRING
"""

FEED = """
    event_id BIGINT, id BIGINT, changed_at TIMESTAMP, received_at TIMESTAMP,
    winery_name STRING, name STRING, ws_name STRING, ws_url STRING,
    deleted_at TIMESTAMP, vv_parings STRING, ws_paring STRING
"""

EDITS = """
    edit_id BIGINT, id BIGINT, target_column STRING,
    old_value STRING, new_value STRING, edited_at TIMESTAMP
"""

IMPORT_LINES = "line_id BIGINT, file_name STRING, payload STRING"
LOOKUPS = "lookup_id BIGINT, searched_at TIMESTAMP, query_text STRING"
PAIR_LABELS = "review_id BIGINT, left_id BIGINT, right_id BIGINT, same_wine BOOLEAN"
SYNONYMS = "entry_id BIGINT, synonym STRING, label STRING"
STOP_LIST = "stop_id BIGINT, stop_tag STRING"
WORKER_RANGES = "worker_name STRING, start_id BIGINT, end_id BIGINT"
DOCUMENTS = "doc_id BIGINT, text STRING"
