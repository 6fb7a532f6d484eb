"""DuckDB SQL equivalents of the monitoring queries."""

from ticketmill.queries.common_sql import (
    ANSWERS,
    CALLS,
    TOTAL_TOKENS,
    casefold_sql,
    strip_sql,
    utc_date_sql,
)
from ticketmill.vocabulary import CATEGORIES, PRIORITIES, SENTIMENTS

VOCABULARY_VIOLATIONS = f"""
WITH {ANSWERS}, given AS (
    SELECT *, 'category' AS field, pred_category AS label, {list(CATEGORIES)} AS allowed FROM named
    UNION ALL SELECT *, 'priority', pred_priority, {list(PRIORITIES)} FROM named
    UNION ALL SELECT *, 'sentiment', pred_sentiment, {list(SENTIMENTS)} FROM named
)
SELECT provider, model, variant, field, label,
    CASE WHEN coalesce({strip_sql("label")}, '') = '' THEN 'missing'
        WHEN list_contains(list_transform(allowed, lambda a: lower(a)), {casefold_sql(strip_sql("label"))}) THEN 'spelling'
        ELSE 'unknown' END AS kind,
    count(*) AS results
FROM given WHERE label IS NULL OR NOT list_contains(allowed, label) GROUP BY 1, 2, 3, 4, 5, 6"""

CONFLICTING_LABELS = f"""
WITH labels AS (
    SELECT text, {casefold_sql("true_category")} AS category, min(id) AS lowest, count(*) AS n FROM tickets GROUP BY ALL
)
SELECT min(lowest) AS first_id, text, sum(n)::BIGINT AS tickets, count(*) AS categories,
    first(category ORDER BY n DESC, category) AS top_category, (sum(n) - max(n))::BIGINT AS unavoidable_errors
FROM labels GROUP BY text HAVING count(*) > 1"""

REPEAT_ANSWER_STABILITY = f"""
WITH {ANSWERS}, peers AS (
    SELECT *, id > min(id) OVER (PARTITION BY ticket_id, provider, model, variant) AS is_repeat,
        count(*) OVER (PARTITION BY ticket_id, provider, model, variant, {casefold_sql("pred_category")}) - 1 AS allies
    FROM named
)
SELECT ticket_id, provider, model, variant, count(*) AS answers, avg(allies) / (count(*) - 1) AS pair_agreement,
    min(confidence) AS min_confidence, max(confidence) AS max_confidence,
    (sum({TOTAL_TOKENS}) FILTER (is_repeat))::BIGINT AS wasted_tokens
FROM peers GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

DRAFT_REPLY_AUDIT = rf"""
WITH {ANSWERS}, drafts AS (
    SELECT *, if({strip_sql("draft_response")} <> '', length(draft_response), NULL) AS chars FROM named
)
SELECT provider, model, variant, count(*) AS results, count(*) - count(chars) AS missing,
    count(*) FILTER (regexp_matches(draft_response, '\{{[A-Za-z_ ]+\}}|\[[A-Za-z_ ]+\]')) AS with_placeholder,
    avg(chars) AS avg_chars, max(chars) AS max_chars
FROM drafts GROUP BY ALL"""

FREQUENT_DRAFTS = f"""
WITH {ANSWERS}
SELECT provider, model, variant, draft_response, count(*) AS est_results,
    (sum(count(*)) OVER (PARTITION BY provider, model, variant))::BIGINT AS drafts
FROM named WHERE draft_response <> '' GROUP BY 1, 2, 3, 4 QUALIFY 100 * est_results >= drafts"""

ESCALATION_QUEUE = f"""
WITH {ANSWERS}, newest AS (SELECT * FROM labeled QUALIFY id = max(id) OVER (PARTITION BY ticket_id))
SELECT ticket_id, row_number() OVER (
        ORDER BY list_position(['critical', 'high', 'medium', 'low'], {casefold_sql("pred_priority")}) NULLS LAST,
            created_at NULLS LAST, ticket_id
    ) AS queue_position, id AS result_id, pred_category, pred_priority, confidence, draft_response
FROM newest WHERE escalated = 1"""

SENTIMENT_MIX = f"""
WITH {ANSWERS}, newest AS (
    SELECT true_category, source, {casefold_sql("pred_sentiment")} AS sentiment FROM labeled
    WHERE pred_sentiment IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY ticket_id)
)
SELECT *, count(*) AS tickets, count(*) / sum(count(*)) OVER (PARTITION BY true_category, source) AS share
FROM newest GROUP BY 1, 2, 3"""

RUN_SESSIONS = f"""
WITH {ANSWERS}, gaps AS (
    SELECT *, epoch_us(created_at)
        - lag(epoch_us(created_at)) OVER (PARTITION BY provider, model, variant ORDER BY created_at) AS gap
    FROM named WHERE created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800e6)
        OVER (PARTITION BY provider, model, variant ORDER BY created_at) AS run_no
    FROM gaps
)
SELECT provider, model, variant, run_no, min(created_at) AS first_at, max(created_at) AS last_at,
    count(*) AS results, count(DISTINCT ticket_id) AS tickets,
    results * 60e6 / nullif(epoch_us(last_at) - epoch_us(first_at), 0) AS results_per_minute
FROM numbered GROUP BY 1, 2, 3, 4"""

PEAK_CALL_RATE = f"""
WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY provider, model ORDER BY epoch_us(started_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS busy
    FROM (SELECT DISTINCT * FROM model_calls WHERE started_at IS NOT NULL)
)
SELECT provider, model, {utc_date_sql("started_at")} AS call_date, count(*) AS calls,
    count(*) FILTER (list_contains(list_transform(replies, lambda r: r.status), 429)) AS throttled_calls,
    max(busy) AS peak_load, first(started_at ORDER BY busy DESC, started_at) AS peak_at
FROM loads GROUP BY 1, 2, 3"""

CALL_OUTCOME_MIX = f"""
WITH {CALLS}, last_replies AS (
    SELECT call_id, attempt AS attempts, readable, valid, u.prompt_tokens, u.completion_tokens
    FROM unpacked u JOIN parsed USING (call_id, attempt)
)
SELECT provider, model, variant,
    CASE WHEN o.outcome <> 'ok' THEN o.outcome WHEN NOT readable THEN 'unreadable_response'
        WHEN NOT valid THEN 'invalid_answer' ELSE 'answered' END AS outcome,
    count(*) AS calls, sum({TOTAL_TOKENS})::BIGINT AS tokens, sum(latency_ms)::BIGINT AS time_ms,
    count(*) / sum(count(*)) OVER (PARTITION BY provider, model, variant) AS share
FROM calls JOIN outcomes o USING (call_id) LEFT JOIN last_replies USING (call_id, attempts) GROUP BY 1, 2, 3, 4"""
