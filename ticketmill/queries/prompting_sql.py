"""DuckDB SQL equivalents of the prompting queries."""

from ticketmill.queries.common_sql import BACKLOG, CALLS

PENDING_WORK = f"WITH {BACKLOG} SELECT provider, model, variant, ticket_id, queue_position FROM backlog"

NEXT_BATCH = f"{PENDING_WORK} WHERE queue_position <= 5"

EXPERIMENT_PROGRESS = f"""
WITH {BACKLOG}, tried AS (SELECT DISTINCT ticket_id, provider, model, variant, true AS has_call FROM model_calls)
SELECT provider, model, variant, true_category, count(*) AS tickets, count(*) FILTER (has_result) AS answered,
    count(*) FILTER (NOT has_result AND has_call) AS called,
    count(*) FILTER (NOT has_result AND has_call IS NULL) AS untouched, avg(has_result::INT) AS coverage
FROM work LEFT JOIN tried USING (ticket_id, provider, model, variant) GROUP BY ALL"""

RENDER_PROMPTS = """
SELECT id AS ticket_id, variant, replace(template, '{{ticket_text}}', text) AS prompt
FROM tickets, prompt_templates"""

MINED_FEW_SHOT_PROMPTS = """
WITH chosen AS (
    SELECT true_category, text FROM triage_results r JOIN tickets t ON t.id = r.ticket_id
    WHERE pred_category = true_category AND confidence BETWEEN 0.7 AND 1
    QUALIFY row_number() OVER (PARTITION BY true_category ORDER BY confidence DESC, length(text), t.id) = 1
), opening AS (
    SELECT count(*)::INT AS examples, coalesce(string_agg(
        'Message: ' || text || chr(10) || 'Category: ' || true_category || chr(10) || chr(10), ''
        ORDER BY true_category), '') AS blocks
    FROM chosen
)
SELECT id AS ticket_id, examples, blocks || replace(template, '{{ticket_text}}', text) AS prompt
FROM tickets, opening, prompt_templates
WHERE variant = 'zero_shot' AND text NOT IN (SELECT text FROM chosen)"""

RETRY_OUTCOMES = f"WITH {CALLS} SELECT * FROM outcomes"

UNPACK_RESPONSES = f"WITH {CALLS} SELECT * FROM unpacked"

PARSE_ANSWERS = (
    f"WITH {CALLS} SELECT * EXCLUDE (prompt_tokens, completion_tokens) FROM parsed"
)
