"""DuckDB SQL equivalents of the table maintenance queries."""

from ticketmill.queries.common_sql import ANSWERS, COST, TOTAL_TOKENS, utc_date_sql

SETUP_STORE = """
SELECT * FROM triage_results
UNION ALL BY NAME SELECT * FROM legacy_results WHERE id NOT IN (SELECT id FROM triage_results)"""

CONSTRAINT_CHECK = """
SELECT * FROM (VALUES
    ('tickets', 'not_null', (SELECT count(*) FROM tickets WHERE text IS NULL OR true_category IS NULL)),
    ('tickets', 'unique_id', (SELECT count(id) - count(DISTINCT id) FROM tickets)),
    ('tickets', 'status', (SELECT count(*) FROM tickets WHERE status NOT IN ('pending', 'processed'))),
    ('ticket_feed', 'not_null', (SELECT count(*) FROM ticket_feed WHERE text IS NULL OR true_category IS NULL)),
    ('ticket_feed', 'unique_id', (SELECT count(ticket_id) - count(DISTINCT ticket_id) FROM ticket_feed)),
    ('ticket_feed', 'status', (SELECT count(*) FROM ticket_feed WHERE status NOT IN ('pending', 'processed'))),
    ('triage_results', 'not_null',
        (SELECT count(*) FROM triage_results WHERE ticket_id IS NULL OR variant IS NULL)),
    ('triage_results', 'unique_id', (SELECT count(id) - count(DISTINCT id) FROM triage_results)),
    ('triage_results', 'variant',
        (SELECT count(*) FROM triage_results WHERE variant NOT IN ('zero_shot', 'few_shot'))),
    ('triage_results', 'escalated', (SELECT count(*) FROM triage_results WHERE escalated NOT IN (0, 1))),
    ('triage_results', 'foreign_key',
        (SELECT count(ticket_id) FROM triage_results WHERE ticket_id NOT IN (SELECT id FROM tickets))),
    ('triage_results', 'unique_run_key',
        (SELECT count(*) - count(DISTINCT (ticket_id, provider, model, variant)) FROM triage_results))
) AS checks(table_name, rule, violations)"""

COMPLETED_TICKETS = """
SELECT ticket_id AS id FROM triage_results WHERE variant = 'zero_shot'
INTERSECT SELECT ticket_id FROM triage_results WHERE variant = 'few_shot'"""

UPDATE_TICKET_STATUS = """
WITH counted AS (
    SELECT id, status AS old_status,
        (SELECT count(DISTINCT variant) FROM triage_results r WHERE r.ticket_id = t.id)::INT AS variants
    FROM tickets t
)
SELECT id, variants, if(variants = 2, 'processed', old_status) AS status,
    status IS DISTINCT FROM old_status AS changed
FROM counted"""

REAPPLY_ESCALATION_THRESHOLD = """
SELECT id, ticket_id, confidence, escalated AS old_escalated, (coalesce(confidence, 0) < 0.7)::INT AS new_escalated
FROM triage_results WHERE old_escalated IS DISTINCT FROM new_escalated"""

UPSERT_LATEST_RESULTS = """
WITH both_inputs AS (
    SELECT * REPLACE (coalesce(provider, 'unknown') AS provider, coalesce(model, 'unknown') AS model) FROM (
        SELECT *, 1 AS standing FROM triage_results UNION ALL BY NAME SELECT *, 0 AS standing FROM legacy_results
    )
)
SELECT ticket_id, provider, model, variant, id, pred_category, pred_priority, pred_sentiment, confidence,
    created_at
FROM both_inputs
QUALIFY row_number() OVER (
    PARTITION BY ticket_id, provider, model, variant ORDER BY created_at DESC NULLS LAST, id DESC, standing DESC
) = 1"""

REFRESH_DAILY_SPEND = f"""
WITH {ANSWERS}, ledger AS (
    SELECT provider, model, {utc_date_sql("created_at")} AS spend_date, count(*) AS results,
        sum({TOTAL_TOKENS})::BIGINT AS tokens, sum({COST}) AS cost_usd
    FROM named WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, sum(cost_usd) OVER (PARTITION BY provider, model ORDER BY spend_date) AS running_cost_usd FROM ledger"""
