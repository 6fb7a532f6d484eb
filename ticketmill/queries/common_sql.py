"""DuckDB SQL fragments shared by the reference queries."""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def casefold_sql(expr: str) -> str:
    """Return SQL that case-folds `expr`, covering only what Latin and Greek labels require."""
    return f"replace(replace(lower({expr}), 'ß', 'ss'), 'ς', 'σ')"


def matches(left: str, right: str) -> str:
    return f"coalesce({casefold_sql(left)} = {casefold_sql(right)}, false)"


def utc_date_sql(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def has_placeholder_sql(expr: str) -> str:
    return rf"coalesce(regexp_matches({expr}, '\{{product_purchased\}}', 'i'), false)"


FILLED_DESCRIPTION = r"""
    regexp_replace(description, '\{product_purchased\}', replace(coalesce(product, ''), '\', '\\'), 'gi')"""

CLEAN_CONTENT = f"""
    {strip_sql(FILLED_DESCRIPTION)} AS text, {strip_sql("category")} AS true_category,
    {strip_sql("priority")} AS true_priority, {strip_sql("channel")} AS source"""

TOTAL_TOKENS = "(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0))"

COST = """(
    coalesce(prompt_tokens, 0) / 1000
        * (SELECT prompt_rate FROM cost_profiles WHERE profile = 'openai_gpt_4o_mini')
    + coalesce(completion_tokens, 0) / 1000
        * (SELECT completion_rate FROM cost_profiles WHERE profile = 'openai_gpt_4o_mini'))"""

# CTEs for all and latest results, with and without ticket columns. A null provider or model becomes 'unknown'.
ANSWERS = f"""
named AS (
    SELECT * REPLACE (coalesce(provider, 'unknown') AS provider, coalesce(model, 'unknown') AS model)
    FROM triage_results
), latest AS (
    SELECT * FROM named QUALIFY id = max(id) OVER (PARTITION BY ticket_id, provider, model, variant)
), labeled AS (
    SELECT r.*, t.* EXCLUDE (id), {matches("pred_category", "true_category")} AS correct,
        {matches("pred_priority", "coalesce(true_priority, '')")} AS priority_correct
    FROM named r JOIN tickets t ON t.id = r.ticket_id
), scored AS (
    SELECT * FROM labeled WHERE id IN (SELECT id FROM latest)
)"""

BACKLOG = """
work AS (
    SELECT t.id AS ticket_id, t.text, t.true_category, p.*, v.*, EXISTS (
        SELECT 1 FROM triage_results r
        WHERE r.ticket_id = t.id AND r.provider = p.provider AND r.model = p.model AND r.variant = v.variant
    ) AS has_result
    FROM tickets t, providers p, prompt_templates v
), backlog AS (
    SELECT *, row_number() OVER (PARTITION BY provider, variant ORDER BY ticket_id) AS queue_position
    FROM work WHERE NOT has_result
)"""

_CONFIDENCE_TEXT = strip_sql("json_extract_string(answer, '$.confidence')")

# CTEs for deduplicated calls and their outcomes, parsed successful responses, and calls with a valid answer.
CALLS = rf"""
calls AS (
    SELECT DISTINCT * FROM model_calls
), replies AS (
    SELECT call_id, unnest(range(1, len(replies) + 1))::INT AS attempt, unnest(replies, recursive := true)
    FROM calls
), judged AS (
    SELECT *,
        CASE WHEN regexp_full_match(retry_after, '[0-9]+') THEN retry_after::DOUBLE
             ELSE pow(2, attempt - 1) END AS pause,
        CASE WHEN status IS NULL THEN 'timeout' WHEN status < 400 THEN 'ok'
             WHEN status <> 429 THEN 'http_error' WHEN attempt = 5 THEN 'rate_limited'
             WHEN pause > 120 THEN 'wait_too_long' END AS ending
    FROM replies
), used AS (
    SELECT * FROM judged
    QUALIFY attempt <= coalesce(min(attempt) FILTER (ending IS NOT NULL) OVER (PARTITION BY call_id), 5)
), outcomes AS (
    SELECT call_id, coalesce(max(ending), 'no_reply') AS outcome, count(attempt)::INT AS attempts,
        coalesce(sum(pause) FILTER (ending IS NULL), 0)::BIGINT AS waited_seconds,
        (coalesce(sum(elapsed_ms), 0) + 1000 * waited_seconds)::BIGINT AS latency_ms
    FROM calls LEFT JOIN used USING (call_id) GROUP BY call_id
), envelopes AS (
    SELECT call_id, attempt, CASE WHEN json_valid(body) THEN body END AS envelope
    FROM replies WHERE status < 400
), unpacked AS (
    SELECT call_id, attempt,
        coalesce(json_type(envelope, '$.choices[0].message.content') = 'VARCHAR', false) AS readable,
        if(readable, json_extract_string(envelope, '$.choices[0].message.content'), NULL) AS content,
        if(readable, coalesce(json_extract_string(envelope, '$.usage.prompt_tokens')::BIGINT, 0), NULL)
            AS prompt_tokens,
        if(readable, coalesce(json_extract_string(envelope, '$.usage.completion_tokens')::BIGINT, 0), NULL)
            AS completion_tokens
    FROM envelopes
), unfenced AS (
    SELECT *, {strip_sql("content")} AS bare,
        if(starts_with(bare, '```'), {strip_sql("regexp_replace(trim(bare, '`'), '^json', '')")}, bare) AS inner_text
    FROM unpacked
), objects AS MATERIALIZED (
    SELECT *, if(starts_with(inner_text, '{{') AND json_valid(inner_text), inner_text, NULL) AS answer
    FROM unfenced
), rated AS (
    SELECT *, CASE coalesce(json_type(answer, '$.confidence'), 'NULL')
        WHEN 'NULL' THEN 0
        WHEN 'BOOLEAN' THEN if({_CONFIDENCE_TEXT} = 'true', 1, 0)
        ELSE if(json_extract_string(answer, '$.confidence') = '', 0, try_cast({_CONFIDENCE_TEXT} AS DOUBLE))
    END AS stated FROM objects
), parsed AS (
    SELECT call_id, attempt, coalesce(answer IS NOT NULL AND isfinite(stated), false) AS valid,
        if(valid, json_extract_string(answer, '$.category'), NULL) AS pred_category,
        if(valid, json_extract_string(answer, '$.priority'), NULL) AS pred_priority,
        if(valid, json_extract_string(answer, '$.sentiment'), NULL) AS pred_sentiment,
        if(valid, json_extract_string(answer, '$.draft_response'), NULL) AS draft_response,
        if(valid, stated, NULL) AS confidence, (confidence < 0.7)::INT AS escalated,
        prompt_tokens, completion_tokens
    FROM rated
), answering AS (
    SELECT c.ticket_id, c.provider, c.model, c.variant, p.*, o.latency_ms
    FROM calls c JOIN outcomes o USING (call_id) JOIN parsed p USING (call_id)
    WHERE o.outcome = 'ok' AND p.attempt = o.attempts AND p.valid
)"""

# CTEs for the results stored by a single run over the full backlog.
NEW_RESULTS = f"""{BACKLOG}, {CALLS},
new_results AS (
    SELECT * FROM answering SEMI JOIN backlog USING (ticket_id, provider, model, variant)
    WHERE call_id IN (SELECT min(call_id) FROM calls GROUP BY ticket_id, provider, model, variant)
)"""

# CTEs for the parsed CSV export records, and the cleaned records from files that pass validation.
EXPORT_RECORDS = rf"""
cut AS (
    SELECT file_id, list_filter(
        list_transform(
            regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', '') || chr(10), '(?:"[^"]*"|[^"\n])*\n'),
            lambda line: regexp_replace(line, '\r?\n$', '')),
        lambda line: line <> '') AS lines
    FROM export_files
), split AS (
    SELECT file_id, list_transform(lines, lambda line: list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda raw: if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw))) AS lines
    FROM cut
), headers AS (
    SELECT file_id, coalesce(lines[1], []) AS header, lines[2:] AS body, list_filter(
        ['Ticket Description', 'Product Purchased', 'Ticket Type', 'Ticket Priority', 'Ticket Channel'],
        lambda wanted: NOT list_contains(coalesce(lines[1], []), wanted)) AS missing
    FROM split
), records AS (
    SELECT file_id,
        nullif(fields[list_position(header, 'Ticket Description')], '') AS description,
        nullif(fields[list_position(header, 'Product Purchased')], '') AS product,
        nullif(fields[list_position(header, 'Ticket Type')], '') AS category,
        nullif(fields[list_position(header, 'Ticket Priority')], '') AS priority,
        nullif(fields[list_position(header, 'Ticket Channel')], '') AS channel
    FROM (SELECT file_id, header, unnest(body) AS fields FROM headers WHERE len(missing) = 0)
), loadable AS (
    SELECT * FROM (SELECT file_id, {CLEAN_CONTENT} FROM records)
    QUALIFY text <> '' AND true_category <> ''
        AND NOT bool_or({has_placeholder_sql("text")}) OVER (PARTITION BY file_id)
)"""

METRIC_COLUMNS = f"""
    count(*) AS tickets, avg(correct::INT) AS category_accuracy, avg(priority_correct::INT) AS priority_accuracy,
    avg(confidence) AS avg_confidence, avg(escalated) AS escalation_rate, avg(latency_ms) AS avg_latency_ms,
    avg({TOTAL_TOKENS}) AS avg_tokens, sum({COST}) AS total_estimated_cost_usd"""
