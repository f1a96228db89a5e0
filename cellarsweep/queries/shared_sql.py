"""Shared DuckDB SQL fragments that implement the catalog's rules for the ``*_sql`` modules.

These statements are used to validate the Spark code, so they favour simplicity over performance
and share no logic with it. Upper-case names are subqueries over tables named after the input files.
"""

from cellarsweep.plans.wine import STOP_TAGS, SYNONYMS

# Matches any of the 29 whitespace characters.
WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def to_utc(timestamp: str) -> str:
    """Convert a timestamp to UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def clean_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def filled(text: str) -> str:
    """Normalize whitespace and convert blank strings to null."""
    return f"nullif({clean_whitespace(text)}, '')"


def normalize_text(text: str) -> str:
    """Normalize whitespace, lowercase the text and convert blank strings to null."""
    return f"lower({filled(text)})"


def with_normalized_names(table: str) -> str:
    """Add the normalized ``producer``, ``product``, ``preferred`` and ``composed`` name columns."""
    return f"""(
        SELECT *, CASE WHEN producer IS NULL OR product IS NULL THEN coalesce(producer, product)
                       WHEN contains(lower(product), lower(producer)) THEN product
                       ELSE producer || ' ' || product END AS composed
        FROM (SELECT *, {filled("winery_name")} AS producer, {filled("name")} AS product,
                     {filled("ws_name")} AS preferred
              FROM {table}))"""


def with_rebuilt_keys(table: str, compared: str = "ws_name") -> str:
    """Extend :func:`with_normalized_names` with the rebuilt key ``after`` and its ``source``."""
    return f"""(
        SELECT *, CASE WHEN preferred IS NULL THEN 'winery+name(ws_name_blank)'
                       WHEN sharers > 1 THEN 'winery+name(ws_name_dup)'
                       ELSE 'ws_name' END AS source,
               CASE WHEN source = 'ws_name' THEN preferred ELSE composed END AS after
        FROM (SELECT *, count(*) OVER (PARTITION BY {compared}) AS sharers FROM {with_normalized_names(table)}))"""


def split_tag_list(table: str, key: str = "id") -> str:
    """Split ``vv_parings`` on commas outside parentheses into ``key, piece_no, piece, unclosed``."""
    return f"""(
        WITH symbols AS (
            SELECT {key}, unnest(symbols) AS symbol, generate_subscripts(symbols, 1) AS place
            FROM (SELECT {key}, regexp_extract_all(vv_parings, '[(),]|[^(),]+') AS symbols
                  FROM {table})),
        balances AS (
            SELECT *, sum((symbol = '(')::INT - (symbol = ')')::INT) OVER so_far AS balance
            FROM symbols WINDOW so_far AS (PARTITION BY {key} ORDER BY place)),
        depths AS (
            SELECT *, balance - least(0, min(balance) OVER (PARTITION BY {key} ORDER BY place))
                      AS depth, symbol = ',' AND depth = 0 AS is_cut
            FROM balances),
        numbered AS (
            SELECT *, sum(is_cut::INT) OVER (PARTITION BY {key} ORDER BY place) AS piece_no
            FROM depths)
        SELECT {key}, piece_no::BIGINT AS piece_no, string_agg(symbol, '' ORDER BY place) AS piece,
               arg_max(depth, place) > 0 AS unclosed
        FROM numbered WHERE NOT is_cut GROUP BY {key}, piece_no)"""


def source_tags(table: str, key: str = "id") -> str:
    """Select both sources' cleaned tags as ``key, origin, place, tag``; ``place`` is the sort key."""
    return f"""(
        SELECT * FROM (
            SELECT {key}, 'vv' AS origin, piece_no AS place, {filled("piece")} AS tag
            FROM {split_tag_list(table, key)}
            UNION ALL
            SELECT {key}, 'ws', 9223372036854775807, {filled("ws_paring")} FROM {table})
        WHERE tag IS NOT NULL)"""


_FIXED_ENTRIES = ", ".join(
    f"(lower({quoted(tag)}), {quoted(label)})" for tag, label in SYNONYMS
)
FIXED_LABELS = f"(SELECT * FROM (VALUES {_FIXED_ENTRIES}) entries(synonym, label))"
FIXED_STOP_TAGS = f"(SELECT unnest([{', '.join(map(quoted, STOP_TAGS))}]))"

USABLE_ENTRIES = f"""(
    SELECT * FROM (SELECT entry_id, {normalize_text("synonym")} AS synonym, {filled("label")} AS label
                   FROM tag_synonyms)
    WHERE synonym IS NOT NULL AND label IS NOT NULL)"""
EDITED_LABELS = f"""(
    SELECT * FROM {USABLE_ENTRIES}
    QUALIFY row_number() OVER (PARTITION BY synonym ORDER BY entry_id) = 1)"""
EDITED_STOP_TAGS = (
    f"(SELECT coalesce({normalize_text('stop_tag')}, '') FROM tag_stop_list)"
)
KNOWN_TAGS = f"""(
    SELECT unnest([synonym, lower(label)]) FROM {USABLE_ENTRIES} UNION {EDITED_STOP_TAGS})"""


def labelled_tags(table: str, key: str = "id", labels: str = FIXED_LABELS) -> str:
    """Map each tag from :func:`source_tags` to its canonical label, if it has one."""
    return f"""(
        SELECT {key}, origin, place, coalesce(label, tag) AS tag
        FROM {source_tags(table, key)} LEFT JOIN {labels} ON lower(tag) = synonym)"""


def merged_tags(
    table: str,
    key: str = "id",
    labels: str = FIXED_LABELS,
    stop_tags: str = FIXED_STOP_TAGS,
) -> str:
    """Deduplicate each row's tags and drop stop tags, giving ``key, place, tag, in_vv, in_ws``."""
    return f"""(
        SELECT {key}, min(place) AS place, arg_min(tag, place) AS tag,
               bool_or(origin = 'vv') AS in_vv, bool_or(origin = 'ws') AS in_ws
        FROM {labelled_tags(table, key, labels)}
        WHERE lower(tag) NOT IN {stop_tags} GROUP BY {key}, lower(tag))"""


def with_tag_lists(table: str, tags_sql: str, key: str = "id") -> str:
    """Aggregate ``tags_sql`` by key and add it as a ``tags`` list and a ``tags_json`` string."""
    return f"""(
        SELECT * EXCLUDE (gathered), coalesce(gathered, []) AS tags
        FROM {table} LEFT JOIN (
            SELECT {key}, list(tag ORDER BY place) AS gathered,
                   '[' || string_agg(to_json(tag)::VARCHAR, ', ' ORDER BY place) || ']' AS tags_json
            FROM {tags_sql} GROUP BY {key}) USING ({key}))"""


def with_derived_tags(table: str, key: str = "id") -> str:
    """Extend :func:`with_normalized_names` with fixed-vocabulary ``tags`` and ``tags_json``."""
    return with_tag_lists(with_normalized_names(table), merged_tags(table, key), key)


def cleaned_catalog(table: str) -> str:
    """Select the catalog's columns with both backfills and the duplicate repair applied."""
    return f"""
        SELECT id, winery_name, name, ws_name, ws_url, {to_utc("deleted_at")} AS deleted_at,
               CASE WHEN id <= 0 THEN text_search
                    WHEN count(winery_name || ws_name || ws_url) OVER same_group > 1 THEN composed
                    ELSE coalesce(text_search, preferred, composed) END AS text_search,
               vv_parings, ws_paring,
               CASE WHEN id > 0 THEN coalesce(pairing, tags_json) ELSE pairing END AS pairing
        FROM {with_derived_tags(table)}
        WINDOW same_group AS (PARTITION BY winery_name, ws_name, ws_url)"""


NORMALIZED_NAMES = with_normalized_names("wine")
DERIVED_TAGS = with_derived_tags("wine")
PRODUCTS = "(SELECT * FROM wine WHERE id > 0)"
EDITED_TAGS = merged_tags(PRODUCTS, labels=EDITED_LABELS, stop_tags=EDITED_STOP_TAGS)

REBUILT_KEYS = (
    f"(SELECT *, text_search AS before FROM {with_rebuilt_keys('wine')} WHERE id > 0)"
)

GROUP_MEMBERS = f"""(
    SELECT * FROM {NORMALIZED_NAMES} JOIN (
        SELECT winery_name, ws_name, ws_url, count(*) AS group_size, min(id) AS group_id
        FROM wine GROUP BY winery_name, ws_name, ws_url HAVING count(*) > 1)
    USING (winery_name, ws_name, ws_url))"""

REPAIRED_KEYS = f"""(
    SELECT id, group_size, 'winery+name(force)' AS source, text_search AS before, composed AS after
    FROM {GROUP_MEMBERS} WHERE id > 0)"""

EVENTS = "(SELECT DISTINCT * FROM wine_feed)"
LATEST_EVENTS = """(
    SELECT * FROM wine_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, event_id DESC) = 1)"""
CURRENT_ROWS = f"""(
    SELECT * FROM wine WHERE id NOT IN (SELECT id FROM wine_feed)
    UNION ALL BY NAME SELECT * FROM {LATEST_EVENTS})"""
