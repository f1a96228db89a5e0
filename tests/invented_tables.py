"""Synthetic input tables for tests. All names, addresses and malformed texts are fictional.

The edge-case tables sample from very small value pools, so ties, collisions and blanks are common.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cellarsweep.sources import schemas

SCHEMAS = {
    "wine": schemas.CATALOG,
    "wine_feed": schemas.FEED,
    "wine_edits": schemas.EDITS,
    "wine_import": schemas.IMPORT_LINES,
    "search_lookups": schemas.LOOKUPS,
    "pair_reviews": schemas.PAIR_LABELS,
    "tag_synonyms": schemas.SYNONYMS,
    "tag_stop_list": schemas.STOP_LIST,
    "worker_ranges": schemas.WORKER_RANGES,
    "documents": schemas.DOCUMENTS,
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)

BLANKS = [None, None, "", " ", "\t\n", "\u3000\x1c"]
PRODUCERS = [
    "Château Alder",
    "Chateau Alder",
    "Cha\u0302teau Alder",
    "Château Aldar",
    "Château Alda",
    "Château",
    "Ro",
    "One",
    "A%_\\",
    "한우 포도원",
    "Bodega 🍇 Sur",
    "Bodega 🍷 Sur",
    "N/A",
]
WORDS = 'Brut Rosé Old Vines Syrah 2019 2020 None Ro #7 "x", \u200b'.split()
TAGS = [
    "Beef",
    "Veal",
    "Game (deer, venison)",
    "Lean fish",
    "white fish",
    "Aperitif",
    "Tofu",
    "Tofo",
    "Bean curd",
    "Figs",
    "Dates",
    "Nibbles",
    "Bites",
    "a (b (c (d, e), f), g)",
    "x)",
    "(y",
    "Bef",
    'Crème "brûlée"',
    "a\\b",
    "[p",
    "q]",
    "Duck（hot",
    "양갈비",
    "🍖",
    "",
    " ",
]
SYNONYMS = [
    ("Beef", "Red Meat"),
    (" BEEF ", "Steak"),
    ("Veal", "red  meat"),
    ("Tofu", "Bean Curd"),
    ("bean curd", "Soy"),
    ("Soy", "Pulses"),
    ("Figs", "Dates"),
    ("Dates", "figs"),
    ("🍖", "Figs"),
    ("Bites", "Nibbles"),
    ("Aperitif", "Sipping"),
    ("Pulses", "PULSES"),
    ("x)", None),
    (None, "Y"),
    ("x)", "Stray"),
    ("", "Z"),
    ("q]", " "),
]
# Deliberately malformed JSON for stored tag lists and import lines.
STORED_LISTS = [
    "",
    "null",
    "[]",
    " [ ] ",
    '["Beef"',
    '["a",]',
    '["a", null]',
    "[1]",
    '[["a"]]',
    '{"a": "b"}',
    '["a"] x',
    "['a']",
    '["White Fish"]',
    '["white fish","WHITE FISH"]',
    '["\\u0054ofu"]',
    '"Tofu"',
]
MALFORMED_LINES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"name": "cut',
    '{"name": "a"} x',
    '{"name": "a"}{"name": "b"}',
    '[{"name": "a"}]',
    '{"name": 1}',
    '{"ws_url": {"a": 1}}',
    '{"Name": "a"}',
    "{'name': 'a'}",
]
RANGES = [
    ("b", 0, 100),
    ("a", 0, 50),
    ("é", 80, 200),
    ("empty", 220, 220),
    ("reversed", 300, 250),
    ("below", -10, -2),
    ("open", 400, None),
    ("beyond", 2**62, None),
]


def arrow_schema(schema: str) -> pa.Schema:
    fields = (field.split() for field in schema.split(","))
    return pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in fields)


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``folder``. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), arrow_schema(schema))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


class _DataGenerator(random.Random):
    def text(self, clean: str) -> str | None:
        variants = [
            clean.lower(),
            f"\xa0{clean} ",
            clean.replace(" ", "\r\n"),
            self.choice(BLANKS),
        ]
        return self.choice([clean] * 4 + variants)

    def name(self) -> str:
        return " ".join(self.sample(WORDS, self.choice([1, 1, 1, 2, 4, 6])))

    def full_name(self) -> str:
        return f"{self.choice(PRODUCERS)} {self.name()}"

    def moment(self) -> datetime:
        return BASE_TIMESTAMP + timedelta(hours=self.randrange(-30, 30, 6))

    def product(self) -> dict:
        row = {
            "winery_name": self.text(self.choice(PRODUCERS)),
            "name": self.text(
                self.choice([self.name(), self.name(), self.full_name()])
            ),
            "ws_name": self.text(self.full_name()),
            "ws_url": self.text(f"u{self.randrange(400)}"),
            "vv_parings": self.text(", ".join(self.choices(TAGS, k=self.randrange(6)))),
            "ws_paring": self.text(
                self.choice([*TAGS, "Shellfish, Crab and Lobster", ","])
            ),
        }
        group = self.choice([None, None, None, 0, 0, self.randrange(20)])
        if group is not None:
            ws_name = ["House Red", "", " ", f"Lot {group}"][min(group, 3)]
            row.update(winery_name="Ro", ws_name=ws_name, ws_url=f"g{group}")
        return row

    def row(self) -> dict:
        return {
            **self.product(),
            "deleted_at": self.choice([None, None, BASE_TIMESTAMP]),
        }


def awkward(seed: int = 0) -> dict[str, list[dict]]:
    """A few hundred rows with negative and huge ids, a hot key in each table, and repeated rows."""
    gen = _DataGenerator(seed)
    ids = [-5, -1, 0, 7, 2**33, 2**40, *gen.sample(range(8, 500), 300)]
    values = [None, "", "old", "None Brut"]
    wine = [
        {
            "id": wine_id,
            **gen.row(),
            "text_search": gen.choice([*values, None, gen.text(gen.full_name())]),
            "pairing": gen.choice([None, gen.choice(STORED_LISTS)]),
        }
        for wine_id in ids
    ]

    feed = []
    for event_id in range(150):
        base_row = gen.choice([wine[3], gen.choice(wine), gen.choice(wine)])
        new_row = gen.row()
        updates = {
            name: new_row[name]
            for name in gen.sample(sorted(new_row), gen.randrange(4))
        }
        changed_at = gen.moment()
        delay = timedelta(hours=gen.choice([-1, 1, 99]), microseconds=gen.randrange(2))
        wine_id = gen.choice([base_row["id"]] * 9 + [gen.randrange(-9, 600)])
        timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
        feed.append(
            {**base_row, **updates, **timestamps, "event_id": event_id, "id": wine_id}
        )

    edits = [
        {
            "edit_id": edit_id,
            "id": gen.choice([7, 7, 7, None, 999, *ids[:8]]),
            "target_column": gen.choice(
                [*["text_search", "pairing"] * 4, "PAIRING", None]
            ),
            "old_value": gen.choice(values),
            "new_value": gen.choice(values),
            "edited_at": gen.choice([None, gen.moment(), gen.moment()]),
        }
        for edit_id in range(120)
    ]
    payloads = MALFORMED_LINES * 2 + [json.dumps(gen.product()) for _ in range(80)]
    query_texts = [
        gen.text(gen.choice([gen.name, gen.full_name])()) for _ in range(200)
    ]
    lookups = [
        {"lookup_id": n, "query_text": text} for n, text in enumerate(query_texts)
    ]
    return {
        "wine": wine,
        "wine_feed": feed + feed[:20] + feed[:1] * 30,
        "wine_edits": edits,
        "wine_import": [
            {"line_id": n, "file_name": "delivery", "payload": text}
            for n, text in enumerate(payloads)
        ],
        "search_lookups": lookups + lookups[:20],
        "pair_reviews": [
            {
                "review_id": review_id,
                "left_id": gen.choice([7, gen.choice(ids)]),
                "right_id": gen.choice([*ids[:20], 999]),
                "same_wine": gen.choice([None, True, False]),
            }
            for review_id in range(-3, 60)
        ],
        "tag_synonyms": [
            {"entry_id": n, "synonym": synonym, "label": label}
            for n, (synonym, label) in reversed(list(enumerate(SYNONYMS)))
        ],
        "tag_stop_list": [
            {"stop_id": n, "stop_tag": tag}
            for n, tag in enumerate(["nibbles", " APERITIF", "Nibbles", "", None])
        ],
        "worker_ranges": [
            dict(zip(("worker_name", "start_id", "end_id"), row)) for row in RANGES
        ],
        "documents": [{"doc_id": n, "text": gen.text(gen.name())} for n in range(80)],
    }
