"""DuckDB common table expressions (CTEs) used to build the queries' ``_SQL`` statements."""

from __future__ import annotations

from collections.abc import Sequence

from termlake.queries.inputs import SPECIMEN_TERM_FIELDS

SPECIMEN_TEXT_FIELDS = (
    "site_code",
    *SPECIMEN_TERM_FIELDS,
    "storage_state",
    "result_unit",
    "remark",
)
SUBJECT_TEXT_FIELDS = ("sex", "occupation", "primary_diagnosis", "home_district")
ANSWER_FIELDS = tuple(f"answer_{number:02}" for number in range(1, 61))

# Profiled columns per feed, hard-coded to keep the SQL independent of the eligibility rule it verifies.
PROFILED_FIELDS = {
    "specimens": (
        "specimen_id",
        "subject_id",
        "visit_number",
        "collected_on",
        *SPECIMEN_TEXT_FIELDS,
    ),
    "subjects": (
        "subject_id",
        "birth_date",
        "enrolled_at",
        "consented",
        "height_cm",
        "stipend",
        *SUBJECT_TEXT_FIELDS,
    ),
    "case_notes": ("note_id", "subject_id", "note_type", "note_text", "written_on"),
    "surveys": ("survey_id", "subject_id", *ANSWER_FIELDS),
}

LABEL_ORDER = "match_type, ontology_uri, class_uri, label"


def values_of(
    feed: str, fields: Sequence[str] | None = None, keep: str = "NULL"
) -> str:
    """Build a SELECT that unpivots the feed's fields to strings, including blanks, and selects ``keep`` as ``kept``."""
    fields = fields or PROFILED_FIELDS[feed]
    casts = ", ".join(
        f"timezone('UTC', {f})::VARCHAR" if f == "enrolled_at" else f"{f}::VARCHAR"
        for f in fields
    )
    return f"""SELECT '{feed}' AS feed_name, processing_dttm, {keep} AS kept,
        unnest({list(fields)}) AS field_name, unnest([{casts}]) AS field_value FROM {feed}_valid"""


def cell_ctes(*selects: str) -> str:
    """Build the ``vals`` (all values), ``cells`` (non-blank values) and ``freq`` (value counts) CTEs."""
    return f"""
    vals AS ({" UNION ALL ".join(selects)}),
    cells AS (SELECT * FROM vals WHERE field_value <> ''),
    freq AS (
        SELECT feed_name, processing_dttm, field_name, field_value, count(*) AS frequency FROM cells GROUP BY ALL)"""


SPECIMEN_CELLS = cell_ctes(values_of("specimens"))
ALL_CELLS = cell_ctes(*map(values_of, PROFILED_FIELDS))


def filled_of(feed: str) -> str:
    """Build a SELECT of the ``row_count`` and non-null count (``held``) for each batch and column of the feed."""
    return f"""SELECT '{feed}' AS feed_name, * FROM (
        UNPIVOT (SELECT processing_dttm AS ts, count(*) AS row_count, count(COLUMNS(*)) FROM {feed}_valid GROUP BY 1)
        ON COLUMNS(* EXCLUDE (ts, row_count)) INTO NAME field_name VALUE held)"""


def field_row_count_sql(table: str, ts_col: str = "processing_dttm") -> str:
    """Build a correlated subquery counting the rows of ``table`` that match a ``filled`` row's run and field."""
    return f"""(SELECT count(*) FROM {table} t
        WHERE (t.feed_name, t.{ts_col}, t.field_name) = (filled.feed_name, filled.ts, filled.field_name))"""


def label_ctes(classes_table: str, prefix: str = "") -> str:
    """Build the ``labels`` (all catalog labels) and ``best`` (top-ranked label per lowercase match key) CTEs."""
    return f"""
    {prefix}labels AS (
        SELECT DISTINCT lower(label) AS match_key, * FROM (
            SELECT pref_label AS label, 'PREF' AS match_type, class_uri, ontology_uri FROM {classes_table}
            UNION ALL SELECT unnest(synonyms), 'SYN', class_uri, ontology_uri FROM {classes_table})
        WHERE label <> ''),
    {prefix}best AS (
        SELECT * FROM {prefix}labels QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY {LABEL_ORDER}) = 1)"""


LABELS = label_ctes("ontology_classes")

MATCHED = f"{LABELS}, matched AS (SELECT * FROM freq JOIN best ON lower(field_value) = match_key)"


def select_dominant_ontology(table: str, keys: str) -> str:
    """Build a SELECT of the ontology with the highest total frequency in each group."""
    return f"""SELECT {keys}, ontology_uri, sum(frequency)::BIGINT AS total_sum FROM {table} GROUP BY {keys}, ontology_uri
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY sum(frequency) DESC, ontology_uri) = 1"""


VALIDATED = f"""{MATCHED},
    winners AS ({select_dominant_ontology("matched", "feed_name, processing_dttm, field_name")}),
    judged AS (
        SELECT m.*, w.ontology_uri AS dominant_uri, m.match_type = 'PREF' AND m.field_value = m.label AND EXISTS (
            SELECT 1 FROM winners a WHERE a.feed_name = m.feed_name AND a.processing_dttm = m.processing_dttm
                AND a.ontology_uri = m.ontology_uri) AS is_valid
        FROM matched m JOIN winners w USING (feed_name, processing_dttm, field_name))"""

DOMINANT = f"dominant AS ({select_dominant_ontology('dictionary_history', 'feed_name, ts, field_name')})"


def indicator_ctes(dictionary_table: str) -> str:
    """Build the ``dominant``, ``accepted``, ``valid_rows`` and ``partial_rows`` CTEs for a dictionary table."""
    match_columns = (
        "feed_name, field_name, field_value, frequency, ts AS processing_dttm"
    )
    return f"""
    dominant AS ({select_dominant_ontology(dictionary_table, "feed_name, ts, field_name")}),
    accepted AS (
        SELECT * FROM {dictionary_table} d
        WHERE EXISTS (SELECT 1 FROM dominant w WHERE w.ontology_uri = d.ontology_uri AND w.ts <= d.ts)),
    valid_rows AS (
        SELECT DISTINCT {match_columns} FROM accepted WHERE preferred_type = 'PREF' AND field_value = preferred_label),
    never_valid AS (
        SELECT * FROM {dictionary_table} d WHERE NOT EXISTS (
            SELECT 1 FROM valid_rows v WHERE v.feed_name = d.feed_name AND v.field_name = d.field_name
                AND v.field_value = d.field_value AND v.processing_dttm <= d.ts)),
    partial_rows AS (
        SELECT {match_columns}, false AS fallback FROM never_valid
        UNION ALL SELECT DISTINCT {match_columns}, true FROM accepted ANTI JOIN never_valid USING (feed_name, ts))"""


def description(definitions: str, pref_label: str) -> str:
    return f"""replace(replace(coalesce({definitions}[1], {pref_label}, ''), '"', ''), chr(10), ' ')"""


def dictionary_cte(matched_table: str, classes_table: str = "ontology_classes") -> str:
    """Build the ``dictionary`` CTE, which maps matched value frequencies to the ``dd_instance`` schema."""
    return f"""
    dictionary AS (
        SELECT m.feed_name, m.field_name, m.field_value, m.frequency,
            {description("c.definitions", "c.pref_label")} AS description,
            m.match_type AS preferred_type, m.label AS preferred_label, m.ontology_uri,
            coalesce(nullif(o.ontology_name, '[]'), '') AS ontology_name, m.processing_dttm AS ts
        FROM {matched_table} m LEFT JOIN {classes_table} c ON c.class_uri = m.class_uri
            LEFT JOIN ontologies o ON o.ontology_uri = m.ontology_uri)"""


def tokenize_sql(text_expr: str) -> str:
    return rf"[lower(w) FOR w IN regexp_extract_all({text_expr}, '[\p{{L}}\p{{N}}]+')]"


def hit_ctes(texts_query: str) -> str:
    """Build the ``hits`` (label matches) and ``ranking`` (ontology ranks) CTEs for a single-column SELECT of texts."""
    return f"""
    texts AS (SELECT txt, {tokenize_sql("txt")} AS ws, row_number() OVER (ORDER BY txt) AS id
        FROM (SELECT DISTINCT txt FROM ({texts_query}) t(txt) WHERE txt IS NOT NULL)),
    places AS (SELECT id, unnest(ws) AS word, generate_subscripts(ws, 1)::INT AS start_word FROM texts),
    runs AS (
        SELECT id, start_word, unnest([1, 2, 3]) AS word_count,
            unnest([word, word || ' ' || second, word || ' ' || second || ' ' || third]) AS phrase
        FROM (SELECT *, lead(word) OVER onward AS second, lead(word, 2) OVER onward AS third
              FROM places WINDOW onward AS (PARTITION BY id ORDER BY start_word))),
    hits AS (SELECT * FROM runs JOIN labels ON phrase = array_to_string({tokenize_sql("label")}, ' ')),
    coverage AS (
        SELECT id, ontology_uri, count(DISTINCT place)::INT AS covered_words
        FROM (SELECT id, ontology_uri, unnest(range(start_word, start_word + word_count)) AS place FROM hits)
        GROUP BY ALL),
    best_hits AS (
        SELECT * FROM hits
        QUALIFY row_number() OVER (
            PARTITION BY id, ontology_uri ORDER BY word_count DESC, start_word, {LABEL_ORDER}) = 1),
    ranking AS (
        SELECT txt, ontology_uri,
            (row_number() OVER (PARTITION BY id ORDER BY covered_words DESC, ontology_uri))::INT AS ontology_rank,
            covered_words, len(ws)::INT AS total_words, class_uri, match_type, label
        FROM coverage JOIN best_hits USING (id, ontology_uri) JOIN texts USING (id))"""


def select_distinct_calls(log_table: str, json_type: str) -> str:
    """Build a SELECT that deduplicates a call log and populates ``body`` for successful calls."""
    return f"""SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(response_json)
        THEN CASE WHEN json_type(response_json) = '{json_type}' THEN response_json END END AS body FROM {log_table}"""


ANSWERS = f"""
    calls AS (
        SELECT *, body ->> '$[0].ontologies[0]."@id"' AS ontology_uri,
            body ->> '$[0].coverageResult.annotations[0].text' AS label,
            body ->> '$[0].coverageResult.annotations[0].matchType' AS match_type,
            body ->> '$[0].coverageResult.annotations[0].annotatedClass.links.self' AS class_uri
        FROM ({select_distinct_calls("recommender_responses", "ARRAY")})),
    answers AS (
        SELECT * FROM calls WHERE body IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY input_text ORDER BY fetched_at DESC, request_id DESC) = 1),
    usable AS (SELECT * FROM answers WHERE label IS NOT NULL AND match_type IS NOT NULL AND ontology_uri IS NOT NULL)"""

DOCUMENTS = f"""
    class_calls AS (
        SELECT request_id, class_uri, fetched_at, body ->> '$.links.ontology' AS ontology_uri,
            body ->> '$.prefLabel' AS pref_label, body ->> '$.synonym[*]' AS synonyms,
            body ->> '$.definition[*]' AS definitions
        FROM ({select_distinct_calls("class_responses", "OBJECT")}) WHERE body IS NOT NULL),
    class_documents AS (
        SELECT * FROM class_calls
        QUALIFY row_number() OVER (PARTITION BY class_uri ORDER BY fetched_at DESC, request_id DESC) = 1)"""

RESPONSE_DICTIONARY = f"""{ANSWERS}, {DOCUMENTS},
    matched AS (SELECT * FROM freq JOIN usable ON field_value = input_text),
    {dictionary_cte("matched", "class_documents")}"""

# Requires WITH RECURSIVE. ``lineage`` pairs each class with itself and with all its ancestors.
LINEAGE = """
    steps AS (
        SELECT * FROM (SELECT class_uri, unnest(parent_uris) AS parent_uri FROM ontology_classes)
        WHERE parent_uri IN (SELECT class_uri FROM ontology_classes)),
    lineage AS (
        SELECT class_uri, class_uri AS ancestor_uri FROM ontology_classes
        UNION SELECT l.class_uri, s.parent_uri FROM lineage l JOIN steps s ON s.class_uri = l.ancestor_uri)"""
