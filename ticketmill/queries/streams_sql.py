"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from ticketmill.queries.common_sql import (
    ANSWERS,
    CLEAN_CONTENT,
    EXPORT_RECORDS,
    casefold_sql,
    has_placeholder_sql,
)
from ticketmill.queries.experiments_sql import DRAIN_BACKLOG, RESULTS_OF_DEFAULT_RUN
from ticketmill.queries.reporting_sql import VARIANT_METRICS

# Ticket IDs depend on arrival order, so this query covers only the other columns.
INGESTED_CONTENT = (
    f"WITH {EXPORT_RECORDS} SELECT DISTINCT *, 'pending' AS status FROM loadable"
)

STREAM_DISTINCT_TICKETS = f"""
SELECT DISTINCT *, 'pending' AS status FROM (SELECT {CLEAN_CONTENT} FROM export_rows)
WHERE text <> '' AND true_category <> '' AND NOT {has_placeholder_sql("text")}"""

STREAM_TICKET_UPSERT = """
WITH winners AS (
    SELECT ticket_id AS id, text, true_category, true_priority, source, coalesce(m.status, 'pending') AS status,
        message_id
    FROM ticket_feed m
    WHERE ticket_id IS NOT NULL AND text IS NOT NULL AND true_category IS NOT NULL
        AND coalesce(m.status, 'pending') IN ('pending', 'processed')
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
)
SELECT * FROM winners UNION ALL SELECT *, NULL FROM tickets WHERE id NOT IN (SELECT id FROM winners)"""

TRIAGE_STREAM = f"""
SELECT * EXCLUDE (variant, provider, model) FROM ({RESULTS_OF_DEFAULT_RUN}) WHERE variant = 'zero_shot'"""

POLL_STORED_BACKLOG = f"""
WITH tried AS (
    FROM ({DRAIN_BACKLOG}) WHERE provider = 'groq' AND variant = 'zero_shot'
), variants AS (
    SELECT ticket_id, variant FROM triage_results UNION SELECT ticket_id, variant FROM tried WHERE answered
)
SELECT t.id AS ticket_id, CASE answered WHEN true THEN 'answered' WHEN false THEN 'pending' ELSE 'earlier' END AS state,
    coalesce(calls_used, 0) AS calls_used, pred_category, confidence, (confidence < 0.7)::INT AS escalated,
    if((SELECT count(*) FROM variants v WHERE v.ticket_id = t.id) = 2, 'processed', t.status) AS status
FROM tickets t LEFT JOIN tried ON tried.ticket_id = t.id"""

STREAM_VARIANT_METRICS = VARIANT_METRICS

STREAM_TICKET_COMPLETION = """
WITH variants AS (
    SELECT ticket_id, variant, count(*) AS n, min(created_at) AS since FROM triage_results GROUP BY ALL
)
SELECT ticket_id, sum(n)::BIGINT AS results, if(count(*) = 2, 'processed', 'pending') AS status,
    if(count(since) = 2, max(since), NULL) AS completed_at
FROM variants GROUP BY ticket_id"""

STREAM_CALL_HEALTH = """
SELECT provider, model, to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS hour_start, count(*) AS calls,
    coalesce(sum(len(replies)), 0)::BIGINT AS attempts,
    coalesce(sum(len(list_filter(replies, lambda r: r.status = 429))), 0)::BIGINT AS throttled_attempts,
    count(*) FILTER (coalesce(replies[-1].status, 400) >= 400) AS failed_calls,
    coalesce(sum(list_sum(list_transform(replies, lambda r: r.elapsed_ms))), 0)::BIGINT AS elapsed_ms
FROM (SELECT DISTINCT * FROM model_calls WHERE started_at IS NOT NULL) GROUP BY 1, 2, 3"""

STREAM_VARIANT_DISAGREEMENTS = f"""
WITH {ANSWERS}
SELECT ticket_id, provider, model, z.id AS zero_shot_id, f.id AS few_shot_id,
    z.pred_category AS zero_shot_category, f.pred_category AS few_shot_category
FROM latest z JOIN latest f USING (ticket_id, provider, model)
WHERE z.variant = 'zero_shot' AND f.variant = 'few_shot'
    AND {casefold_sql("z.pred_category")} IS DISTINCT FROM {casefold_sql("f.pred_category")}"""

STREAM_ESCALATION_ALERTS = f"""
WITH {ANSWERS}
SELECT provider, model, variant, to_timestamp((floor(epoch(created_at) / 21600) - back) * 21600) AS window_start,
    count(*) AS results, count(*) FILTER (escalated = 1) AS escalations, escalations / results AS escalation_rate,
    results >= 10 AND escalation_rate > 0.25 AS alert
FROM named, range(4) AS earlier(back)
WHERE created_at IS NOT NULL AND escalated IS NOT NULL GROUP BY 1, 2, 3, 4"""
