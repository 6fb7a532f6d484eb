"""DuckDB reference SQL for the results stored by experiment runs."""

from ticketmill.queries.common_sql import (
    BACKLOG,
    CALLS,
    METRIC_COLUMNS,
    NEW_RESULTS,
    matches,
)
from ticketmill.queries.upkeep_sql import SETUP_STORE

# The ids of new results are arbitrary, so this query excludes them.
RESULTS_OF_DEFAULT_RUN = f"""
WITH {NEW_RESULTS}
SELECT ticket_id, variant, provider, model, pred_category, pred_priority, pred_sentiment, draft_response,
    confidence, escalated, latency_ms, prompt_tokens, completion_tokens
FROM new_results WHERE provider = 'groq'"""

RUN_SMOKE_BATCH = f"""
WITH {NEW_RESULTS}
SELECT variant, ticket_id, call_id IS NOT NULL AS stored, pred_category, confidence, escalated
FROM backlog LEFT JOIN new_results USING (ticket_id, provider, model, variant)
WHERE provider = 'groq' AND queue_position <= 5"""

RESUME_EXPERIMENT = f"""
WITH everything AS (
    SELECT *, false AS is_new FROM triage_results
    UNION ALL BY NAME SELECT *, true AS is_new FROM ({RESULTS_OF_DEFAULT_RUN})
), marked AS (
    SELECT *, provider = 'groq' AND model = (SELECT model FROM providers WHERE provider = 'groq') AS is_own
    FROM everything
)
SELECT t.id AS ticket_id,
    count(*) FILTER (is_own AND variant = 'zero_shot') AS zero_shot_results,
    count(*) FILTER (is_own AND variant = 'few_shot') AS few_shot_results,
    count(*) FILTER (is_new) AS new_results, if(count(DISTINCT variant) = 2, 'processed', t.status) AS status
FROM tickets t LEFT JOIN marked r ON r.ticket_id = t.id GROUP BY t.id, t.status"""

DRAIN_BACKLOG = f"""
WITH {BACKLOG}, {CALLS}, successes AS (
    SELECT * FROM answering QUALIFY call_id = min(call_id) OVER (PARTITION BY ticket_id, provider, model, variant)
)
SELECT b.ticket_id, b.provider, b.variant, (
        SELECT count(*) FROM calls c
        WHERE c.ticket_id = b.ticket_id AND c.provider = b.provider AND c.model = b.model
            AND c.variant = b.variant AND (s.call_id IS NULL OR c.call_id <= s.call_id)
    ) AS calls_used, s.call_id IS NOT NULL AS answered, s.call_id, s.pred_category, s.confidence
FROM backlog b LEFT JOIN successes s USING (ticket_id, provider, model, variant)"""

SERVE_BATCH_REQUESTS = f"""
WITH {NEW_RESULTS}, asked AS (
    SELECT request_id, received_at, lower(coalesce(provider, 'groq')) AS provider, v.variant,
        coalesce(ticket_limit, 5) AS wanted
    FROM batch_requests r JOIN prompt_templates v ON coalesce(r.variant, 'zero_shot') IN (v.variant, 'both')
    WHERE wanted >= 1
), claims AS (
    SELECT *, sum(wanted) OVER (PARTITION BY provider, variant ORDER BY received_at NULLS LAST, request_id) AS upto
    FROM asked
)
SELECT request_id, provider, variant, ticket_id, call_id IS NOT NULL AS stored, pred_category
FROM backlog JOIN claims USING (provider, variant) LEFT JOIN new_results USING (ticket_id, provider, model, variant)
WHERE queue_position > upto - wanted AND queue_position <= upto"""

EXPERIMENT_TO_REPORT = f"""
WITH {NEW_RESULTS}, everything AS (
    SELECT *, false AS is_new FROM ({SETUP_STORE}) UNION ALL BY NAME SELECT *, true AS is_new FROM new_results
), labeled AS (
    SELECT r.*, {matches("pred_category", "true_category")} AS correct,
        {matches("pred_priority", "coalesce(true_priority, '')")} AS priority_correct
    FROM everything r JOIN tickets t ON t.id = r.ticket_id
)
SELECT coalesce(provider, 'unknown') AS provider, coalesce(model, 'unknown') AS model, variant,
    count(*) FILTER (is_new) AS new_results, {METRIC_COLUMNS}
FROM labeled GROUP BY 1, 2, 3"""
