"""Generate a small data lake of edge cases: nulls, blanks, duplicates, ties, cycles, malformed JSON and unusual text.

All data is synthetic, including the corrupted response bodies. The vocabulary is deliberately small
so that labels collide often and every tie-breaking rule is exercised.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from termlake.sources import tables

ONTOLOGIES = [f"http://terms.test/{name}" for name in ("A", "B", "a", "Ä", "withdrawn")]
CLASS_URIS = [f"http://terms.test/class/{number}" for number in range(45)]
BATCH_TIMESTAMPS = ["1704000000000", "1705000000000", "1706000000000", "999"]
START_TIME = datetime(2024, 1, 31, 23, 58, tzinfo=timezone.utc)

TERMS = [
    *(
        "liver",
        "Liver",
        "LIVER",
        "liver lobe",
        "lobe, liver",
        "left liver lobe",
        "upper left liver lobe",
        "heart",
    ),
    *(
        "mouse",
        "house mouse",
        "Mus",
        "fever",
        "Fever's",
        'hay "fever"',
        "α-blocker",
        "Α-BLOCKER",
        "café",
        "肝臓",
    ),
    *(
        "1",
        "2",
        "true",
        "170.0",
        "12.50",
        "2024-01-31",
        "type",
        "tissue type",
        "id",
        "code",
        " padded ",
        "🙂 face",
    ),
]
NON_TERMS = [
    None,
    None,
    "",
    " ",
    "NULL",
    "n/a",
    "livr",
    "lvier",
    "heart ",
    "café",
    "a\nb",
    "%",
    "`x`",
    "\\",
]
FIELD_NAMES = [
    "tissue_type",
    "tissue-type",
    "dx.code",
    "house mouse",
    "id",
    "Liver",
    "old_processing_dttm",
]
DATA_TYPES = [
    "string",
    "int",
    "bigint",
    "double",
    "array<int>",
    "map<string,double>",
    "struct<a:double>",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    '[{"evaluationScore": 0.',
    "<html>busy</html>",
    "null",
    "7",
    '"[]"',
    "[] []",
    "{}{}",
]

FEED_TYPES = {
    "specimens": {
        **dict.fromkeys(["specimen_id", "subject_id"], pa.int64()),
        **dict.fromkeys(
            ["site_code", "organism", "tissue_type", "diagnosis", "medication"],
            pa.string(),
        ),
        "storage_state": pa.string(),
        "visit_number": pa.int64(),
        "aliquot_count": pa.int32(),
        "result_value": pa.float64(),
        "result_unit": pa.string(),
        "collected_on": pa.date32(),
        "remark": pa.string(),
    },
    "subjects": {
        "subject_id": pa.int64(),
        **dict.fromkeys(
            ["sex", "occupation", "primary_diagnosis", "home_district"], pa.string()
        ),
        "birth_date": pa.date32(),
        "enrolled_at": pa.timestamp("us", "UTC"),
        "consented": pa.bool_(),
        "household_size": pa.int32(),
        "height_cm": pa.float32(),
        "weight_kg": pa.float64(),
        "stipend": pa.decimal128(9, 2),
        "allergies": pa.list_(pa.string()),
        "contact": pa.struct({"channel": pa.string(), "opted_out": pa.bool_()}),
        "old_processing_dttm": pa.string(),
    },
    "case_notes": {
        **dict.fromkeys(["note_id", "subject_id"], pa.int64()),
        **dict.fromkeys(["note_type", "note_text"], pa.string()),
        "written_on": pa.date32(),
    },
    "surveys": {
        **dict.fromkeys(["survey_id", "subject_id"], pa.int64()),
        **{f"answer_{number:02}": pa.string() for number in range(1, 61)},
    },
}

VALUES_BY_TYPE = {
    pa.int32(): [1, 2, None],
    pa.int64(): [1, 2, 3, -4, 2**40, None],
    pa.float32(): [170.0, 178.7, None],
    pa.float64(): [1.0, float("nan"), None],
    pa.bool_(): [True, False, None],
    pa.date32(): [date(2024, 1, 31), date(1931, 2, 1), None],
    pa.timestamp("us", "UTC"): [
        START_TIME,
        START_TIME + timedelta(milliseconds=120),
        None,
    ],
    pa.decimal128(9, 2): [Decimal("12.50"), Decimal("-3.00"), None],
    pa.list_(pa.string()): [None, [], [None, ""], ["liver", "liver", "LIVER", "dust"]],
    FEED_TYPES["subjects"]["contact"]: [
        None,
        {},
        {"channel": "mouse", "opted_out": True},
        {"channel": ""},
    ],
}


def write_edge_case_lake(folder: Path, seed: int = 1) -> str:
    """Write all lake tables to ``folder``. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    for name, column_types in FEED_TYPES.items():
        schema = pa.schema({**column_types, tables.BATCH: pa.string()})
        pq.write_table(
            pa.Table.from_pylist(_generate_feed_rows(rng, column_types), schema),
            folder / f"{name}_valid.parquet",
        )
    rows_by_table = {
        tables.ONTOLOGIES: [
            *zip(ONTOLOGIES, "ABCD", ["First", None, "", "[]"]),
            ("http://terms.test/Z", "Z", "Idle"),
        ],
        tables.ONTOLOGY_CLASSES: [
            _generate_class_row(rng, uri) for uri in CLASS_URIS[:-5]
        ],
        tables.RECOMMENDER_RESPONSES: _generate_call_logs(
            rng, [*TERMS, "n/a", " ", "", "dx.code"], _generate_recommendations
        ),
        tables.CLASS_RESPONSES: _generate_call_logs(
            rng, CLASS_URIS[-25:], _generate_class_document
        ),
        tables.FEED_FIELDS: _generate_field_listing(rng),
        tables.DICTIONARY_HISTORY: _generate_history_rows(rng),
        tables.ONTOLOGY_RESPONSES: _generate_call_logs(
            rng, ONTOLOGIES, _generate_ontology_document
        ),
    }
    for table, rows in rows_by_table.items():
        records = [dict(zip(table.columns, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table.schema)),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def _add_duplicates(dice: random.Random, rows: list) -> list:
    return rows + dice.choices(rows, k=len(rows) // 5)


def _random_list_or_none(
    dice: random.Random, choices: list, max_length: int
) -> list | None:
    return (
        None
        if dice.random() < 0.15
        else dice.choices(choices, k=dice.randint(0, max_length))
    )


def _generate_feed_rows(
    dice: random.Random, column_types: dict[str, pa.DataType]
) -> list[dict]:
    """Generate rows from a small value pool per column, plus a single-row batch with only its ID populated."""
    pools = {
        name: VALUES_BY_TYPE.get(dtype) or dice.sample(TERMS + NON_TERMS, 9)
        for name, dtype in column_types.items()
    }
    for text_column in sorted({"remark", "note_text"} & set(pools)):
        pools[text_column] = [
            None,
            "",
            *(
                dice.choice(" \n,").join(dice.choices(TERMS, k=size))
                for size in range(1, 25)
            ),
        ]
    id_column = next(iter(column_types))
    pools[id_column], pools[tables.BATCH] = range(40), BATCH_TIMESTAMPS
    rows = [
        {name: dice.choice(pool) for name, pool in pools.items()} for _ in range(60)
    ]
    return [
        *_add_duplicates(dice, rows),
        {id_column: 77, tables.BATCH: "1705500000000"},
    ]


def _generate_class_row(dice: random.Random, uri: str) -> tuple:
    labels = [*TERMS, None, "", "---"]
    definitions = _random_list_or_none(
        dice, [None, "", 'A "quoted"\nline.', "Plain."], 2
    )
    parents = _random_list_or_none(dice, [*CLASS_URIS, uri, None], 2)
    return (
        uri,
        dice.choice(ONTOLOGIES),
        dice.choice(labels),
        _random_list_or_none(dice, labels, 2),
        definitions,
        parents,
    )


def _generate_call_logs(
    dice: random.Random, lookup_keys: list[str], generate_response
) -> list[tuple]:
    def generate_call(request_id: int) -> tuple:
        body = json.dumps(
            generate_response(dice),
            ensure_ascii=dice.random() < 0.5,
            indent=dice.choice([None, 1]),
        )
        body = (
            dice.choice([*MALFORMED_BODIES, "[]", '{"error": 1}'])
            if dice.random() < 0.3
            else f" {body}\n"
        )
        fetched_at = START_TIME + timedelta(
            seconds=dice.choice([0, 1, 59, 60, 61, 120, 121, 3720])
        )
        return (
            request_id,
            dice.choice(lookup_keys),
            fetched_at,
            dice.choice([200] * 8 + [500, None]),
            body,
        )

    return _add_duplicates(
        dice, [generate_call(request_id) for request_id in range(120)]
    )


def _drop_random_fields(dice: random.Random, **fields: object) -> dict:
    return {name: value for name, value in fields.items() if dice.random() < 0.9}


def _generate_recommendations(dice: random.Random) -> list[dict]:
    def generate_annotation() -> dict:
        annotated_class = {
            "links": _drop_random_fields(dice, self=dice.choice(CLASS_URIS[-30:]))
        }
        return _drop_random_fields(
            dice,
            to=4,
            text=dice.choice(TERMS),
            matchType=dice.choice(["PREF", "SYN"]),
            annotatedClass=annotated_class,
        )

    def generate_recommendation() -> dict:
        ontologies = [
            {"@id": uri}
            for uri in dice.sample(ONTOLOGIES, dice.choice([0, 1, 1, 1, 2]))
        ]
        coverage = {
            "annotations": [
                generate_annotation() for _ in range(dice.choice([0, 1, 1, 1, 2]))
            ]
        }
        return _drop_random_fields(
            dice,
            evaluationScore=dice.choice([1, 0.25]),
            ontologies=ontologies,
            coverageResult=coverage,
        )

    return [generate_recommendation() for _ in range(dice.randint(1, 3))]


def _generate_class_document(dice: random.Random) -> dict:
    _, ontology, label, synonyms, definitions, _ = _generate_class_row(dice, "")
    return _drop_random_fields(
        dice,
        prefLabel=label,
        synonym=synonyms,
        definition=definitions,
        links={"ontology": ontology},
    )


def _generate_ontology_document(dice: random.Random) -> dict:
    name = dice.choice(
        ["Anatomy", ' "Anatomy"\n', "", "[]", [], {"en": "Anatomy"}, None]
    )
    return _drop_random_fields(dice, acronym=dice.choice(["AN", "an", None]), name=name)


def _generate_runs(dice: random.Random) -> list[tuple[str, str]]:
    return [
        (feed, ts)
        for feed in ("labs", "Labs", "a/b=c", "x y", "é")
        for ts in dice.sample(BATCH_TIMESTAMPS, 3)
    ]


def _generate_field_listing(dice: random.Random) -> list[tuple]:
    return [
        (*run, position, name, dice.choice(DATA_TYPES))
        for run in _generate_runs(dice)
        for position, name in enumerate(dice.sample(FIELD_NAMES, 5), 1)
    ]


def _generate_history_rows(dice: random.Random) -> list[tuple]:
    """Generate history rows covering frequency ties, 32-bit overflow and an all-valid run that triggers the fallback."""
    rows = [
        (
            "tidy",
            "id",
            "heart",
            0,
            "",
            "PREF",
            "heart",
            ONTOLOGIES[0],
            "",
            BATCH_TIMESTAMPS[1],
        )
    ]
    for feed, ts in _generate_runs(dice):
        for _ in range(12):
            value = dice.choice(TERMS[:9])
            uri = dice.choice(ONTOLOGIES)
            match_details = (
                dice.choice(["", "A part."]),
                dice.choice(["PREF", "SYN"]),
                dice.choice([value, value.upper()]),
            )
            rows.append(
                (
                    feed,
                    dice.choice(FIELD_NAMES),
                    value,
                    dice.choice([1, 1, 2, 2**31]),
                    *match_details,
                    uri,
                    "",
                    ts,
                )
            )
    return _add_duplicates(dice, rows)
