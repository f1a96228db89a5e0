"""Pure-Python reference implementation of the catalog rules, independent of the library and SQL."""

import json
from collections import Counter
from functools import cache

from tests.brute_force import composed, fold, group_by, split_outside_brackets, tidy
from tests.support import read_stored_rows

NAME_COLUMNS = ("winery_name", "name", "ws_name")
TAG_SOURCE_COLUMNS = ("vv_parings", "ws_paring")
FIELDS = (*NAME_COLUMNS, "ws_url", *TAG_SOURCE_COLUMNS)

# The fixed vocabulary: maps each canonical label to its synonyms.
FIXED_LABELS = {
    "Chicken and Turkey": ["Poultry"],
    "Beef and Venison, Veal": [
        "Beef",
        "Veal",
        "Beef and Venison",
        "Game (deer, venison)",
    ],
    "Cured meat": ["Cured Meat"],
    "Tomato-based Dishes": ["Pasta"],
    "Chilis and Hot Spicy Foods": ["Spicy food"],
    "White Fish": ["Lean fish"],
    "Meaty and Oily Fish": ["Rich fish (salmon, tuna etc)"],
    "Shellfish, Crab and Lobster": ["Shellfish"],
    "Goats' Cheese and Feta": ["Goat's Milk Cheese", "Goat cheese"],
    "Manchego and Parmesan": ["Mature and hard cheese"],
    "Cheddar and Gruyere": ["Cheddar", "Gruyere"],
    "Blue Cheeses": ["Blue cheese"],
    "Brie and Camembert": ["Mild and soft cheese"],
    "Fruit-based Desserts": ["Fruity desserts"],
}
FIXED_VOCABULARY = (
    {fold(tag): label for label, tags in FIXED_LABELS.items() for tag in tags},
    {"aperitif", "appetizers and snacks"},
)


def source_tags(row):
    return list(
        filter(
            None,
            map(
                tidy,
                [*split_outside_brackets(row.get("vv_parings")), row.get("ws_paring")],
            ),
        )
    )


def deduplicate_ignoring_case(tags):
    return [variants[0] for variants in group_by(tags, str.lower).values()]


def tag_list(row, vocabulary=FIXED_VOCABULARY):
    labels, stop_tags = vocabulary
    mapped_tags = (labels.get(tag.lower(), tag) for tag in source_tags(row))
    return deduplicate_ignoring_case(
        tag for tag in mapped_tags if tag.lower() not in stop_tags
    )


def tag_set(row, vocabulary=FIXED_VOCABULARY):
    return set(map(str.lower, tag_list(row, vocabulary)))


def pairing(row, vocabulary=FIXED_VOCABULARY):
    tags = tag_list(row, vocabulary)
    return json.dumps(tags, ensure_ascii=False) if tags else None


def first_choice(row):
    return tidy(row["ws_name"]) or composed(row)


def find_ids_with_unique_name(rows, normalize=lambda name: name):
    name_counts = Counter(normalize(row["ws_name"]) for row in rows)
    named_rows = (row for row in rows if tidy(row["ws_name"]))
    return {
        row["id"] for row in named_rows if name_counts[normalize(row["ws_name"])] == 1
    }


def rebuilt_keys(rows, normalize=lambda name: name):
    unique_name_ids = find_ids_with_unique_name(rows, normalize)
    keys = {
        row["id"]: (first_choice if row["id"] in unique_name_ids else composed)(row)
        for row in rows
    }
    return {row_id: key for row_id, key in keys.items() if row_id > 0}


def find_duplicate_groups(rows):
    groups = group_by(
        rows, lambda row: (row["winery_name"], row["ws_name"], row["ws_url"])
    )
    return [
        members
        for key, members in groups.items()
        if None not in key and len(members) > 1
    ]


def repaired_keys(rows, sizes=range(2, 10**9)):
    members = (
        row
        for group in find_duplicate_groups(rows)
        if len(group) in sizes
        for row in group
    )
    return {row["id"]: composed(row) for row in members if row["id"] > 0}


def compute_backfill_values(rows, target_column, compute_value):
    return {
        row["id"]: compute_value(row)
        for row in rows
        if row["id"] > 0 and row[target_column] is None
    }


def apply_updates(rows, target_column, values_by_id):
    return [
        row | {target_column: values_by_id.get(row["id"], row[target_column])}
        for row in rows
    ]


def clean_rows(rows):
    keys = compute_backfill_values(rows, "text_search", first_choice) | repaired_keys(
        rows
    )
    rows_with_keys = apply_updates(rows, "text_search", keys)
    return apply_updates(
        rows_with_keys, "pairing", compute_backfill_values(rows, "pairing", pairing)
    )


def get_match_keys(row):
    has_both_names = tidy(row["winery_name"]) and tidy(row["name"])
    return {
        "composed_name": has_both_names and fold(composed(row)),
        "ws_url": tidy(row["ws_url"]) and row["ws_url"],
        "ws_name": fold(row["ws_name"]),
    }


class ReferenceCatalog:
    """In-memory reference model that loads the tables in a data directory as lists of dicts."""

    def __init__(self, data_dir: str):
        self.table = cache(lambda name: read_stored_rows(data_dir, name))
        self.wines = sorted(self.table("wine"), key=lambda row: row["id"])
        self.products = [row for row in self.wines if row["id"] > 0]
        self.keys = rebuilt_keys(self.wines)
        self.halfway = self.wines[-1]["id"] // 2

        unique_events = {
            event["event_id"]: event for event in self.table("wine_feed")
        }.values()
        self.events = sorted(
            unique_events, key=lambda event: (event["changed_at"], event["event_id"])
        )

        entries = sorted(
            self.table("tag_synonyms"), key=lambda entry: entry["entry_id"]
        )
        self.usable = [x for x in entries if tidy(x["synonym"]) and tidy(x["label"])]
        labels = {
            fold(entry["synonym"]): tidy(entry["label"])
            for entry in reversed(self.usable)
        }
        self.editors = labels, {
            fold(row["stop_tag"]) for row in self.table("tag_stop_list")
        }

    def merged(self):
        """Return the catalog rows after upserting the latest change log event for each id."""
        rows = {row["id"]: row for row in self.wines}
        for row_id, event in {event["id"]: event for event in self.events}.items():
            old_row = rows.get(row_id, dict.fromkeys(self.wines[0]))
            rows[row_id] = old_row | {
                name: event[name] for name in ("id", "deleted_at", *FIELDS)
            }
            for target_column, source_columns in (
                ("text_search", NAME_COLUMNS),
                ("pairing", TAG_SOURCE_COLUMNS),
            ):
                if any(old_row[name] != event[name] for name in source_columns):
                    rows[row_id][target_column] = None
        return list(rows.values())

    def edited(self, rows, only_if_current=False):
        """Apply the manual edits and return the resulting rows and the ids of rejected edits."""
        rows, rejected_ids = {row["id"]: dict(row) for row in rows}, []

        def sort_key(edit):
            return edit["edited_at"] is not None, edit["edited_at"], edit["edit_id"]

        for edit in sorted(self.table("wine_edits"), key=sort_key):
            row, target_column = rows.get(edit["id"]), edit["target_column"]
            is_valid = row and target_column in ("text_search", "pairing")
            if is_valid and (
                not only_if_current or row[target_column] == edit["old_value"]
            ):
                row[target_column] = edit["new_value"]
            else:
                rejected_ids.append(edit["edit_id"])
        return list(rows.values()), rejected_ids

    def delivered(self):
        """Return the parsed fields of each valid import line, keyed by line id, ascending."""
        valid_rows = {}
        for line in sorted(self.table("wine_import"), key=lambda line: line["line_id"]):
            try:
                parsed = json.loads(line["payload"])
                row = {name: parsed.get(name) for name in FIELDS}
            except (AttributeError, TypeError, ValueError):
                continue
            if all(
                isinstance(value, str | None) for value in row.values()
            ) and first_choice(row):
                valid_rows[line["line_id"]] = row
        return valid_rows

    def best_match(self, row):
        """Return the first rule that matches an imported row, and the matching catalog ids."""
        for rule, value in get_match_keys(row).items():
            if matched_ids := value and [
                x["id"] for x in self.wines if get_match_keys(x)[rule] == value
            ]:
                return rule, matched_ids
        return "none", []
