"""DuckDB SQL equivalents of the ingestion queries."""

from ticketmill.queries.common_sql import (
    CLEAN_CONTENT,
    EXPORT_RECORDS,
    FILLED_DESCRIPTION,
    has_placeholder_sql,
    strip_sql,
)

READ_EXPORT_FILES = f"WITH {EXPORT_RECORDS} SELECT * FROM records"

CSV_SCAN = READ_EXPORT_FILES

CHECK_EXPORT_HEADERS = f"""
WITH {EXPORT_RECORDS}
SELECT file_id, len(missing) = 0 AS accepted, coalesce(array_to_string(missing, ', '), '') AS missing_columns,
    coalesce(array_to_string(header, ', '), '') AS available_columns
FROM headers"""

CLEAN_EXPORT_ROWS = f"""
SELECT *, CASE WHEN coalesce(text, '') = '' THEN 'blank_text'
    WHEN coalesce(true_category, '') = '' THEN 'blank_category' ELSE 'kept' END AS verdict
FROM (SELECT row_id, {CLEAN_CONTENT} FROM export_rows)"""

PLACEHOLDER_AUDIT = f"""
SELECT export_id, count(*) AS records,
    count(*) FILTER ({has_placeholder_sql("description")}) AS with_placeholder,
    count(*) FILTER ({has_placeholder_sql("description")} AND coalesce(product, '') = '') AS without_product,
    count(*) FILTER ({has_placeholder_sql(FILLED_DESCRIPTION)}) AS leftover, leftover = 0 AS passed
FROM export_rows GROUP BY export_id"""

DEDUP_EXPORT_ROWS = f"""
SELECT min(row_id) AS first_row_id, text, true_category, true_priority, source, count(*) AS copies
FROM ({CLEAN_EXPORT_ROWS}) WHERE verdict = 'kept' GROUP BY ALL"""

CLASS_COUNTS = """
SELECT false AS is_total, true_category, count(*) AS tickets FROM tickets GROUP BY true_category
UNION ALL SELECT true, NULL, count(*) FROM tickets"""

WRITE_TICKETS_CSV = """
SELECT nullif(text, '') AS text, nullif(true_category, '') AS true_category,
    nullif(true_priority, '') AS true_priority, nullif(source, '') AS source
FROM tickets"""

LOAD_MAPPED_SOURCE = f"""
SELECT row_number() OVER (ORDER BY min(doc_id)) AS id, text, true_category, NULL::VARCHAR AS true_priority,
    source, 'pending' AS status
FROM (
    SELECT doc_id, {strip_sql("text")} AS text, {strip_sql("lang")} AS true_category, {strip_sql("source")} AS source
    FROM documents
)
WHERE text <> '' AND true_category <> '' GROUP BY text, true_category, source"""

INSERT_FEED_TICKETS = """
WITH checked AS (
    SELECT DISTINCT *, CASE WHEN text IS NULL THEN 'null_text' WHEN true_category IS NULL THEN 'null_category'
        WHEN status NOT IN ('pending', 'processed') THEN 'bad_status' END AS fault
    FROM ticket_feed
), judged AS (
    SELECT *, coalesce(fault, if(
        EXISTS (SELECT 1 FROM tickets t WHERE t.id = m.ticket_id) OR EXISTS (
            SELECT 1 FROM checked e
            WHERE e.fault IS NULL AND e.ticket_id = m.ticket_id AND e.message_id < m.message_id),
        'id_taken', 'inserted')) AS outcome
    FROM checked m
), ids AS (
    SELECT id FROM tickets UNION ALL SELECT ticket_id FROM judged WHERE outcome = 'inserted'
)
SELECT message_id, outcome,
    if(outcome = 'inserted', coalesce(ticket_id, (SELECT coalesce(max(id), 0) FROM ids)
        + row_number() OVER (PARTITION BY outcome, ticket_id ORDER BY message_id)), NULL) AS stored_id,
    if(outcome = 'inserted', coalesce(status, 'pending'), NULL) AS stored_status
FROM judged"""

# Loads assign IDs in nondeterministic order, so these two queries cover only the content columns.
LOADABLE_FILE_CONTENT = (
    f"WITH {EXPORT_RECORDS} SELECT DISTINCT * EXCLUDE (file_id) FROM loadable"
)

LOADABLE_ROW_CONTENT = f"""
SELECT DISTINCT * EXCLUDE (export_id) FROM (SELECT export_id, {CLEAN_CONTENT} FROM export_rows)
QUALIFY text <> '' AND true_category <> ''
    AND NOT bool_or({has_placeholder_sql("text")}) OVER (PARTITION BY export_id)"""
