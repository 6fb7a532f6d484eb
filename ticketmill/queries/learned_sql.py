"""DuckDB SQL equivalent of the cost forecast, the only ML query with an exact result."""

from ticketmill.queries.common_sql import BACKLOG, COST

FORECAST_PENDING_COST = f"""
WITH {BACKLOG}, newest AS (
    SELECT * FROM triage_results QUALIFY id = max(id) OVER (PARTITION BY ticket_id, provider, model, variant)
), fits AS (
    SELECT provider, model, variant, count(*) AS n, avg(completion_tokens) AS completion,
        if(count(DISTINCT length(text)) > 1, regr_slope(prompt_tokens, length(text)), 0) AS slope,
        avg(prompt_tokens) - slope * avg(length(text)) AS intercept
    FROM work JOIN newest USING (ticket_id, provider, model, variant)
    WHERE prompt_tokens > 0 AND completion_tokens > 0 GROUP BY 1, 2, 3
), forecasts AS (
    SELECT provider, model, variant, coalesce(max(n), 0) AS trained_on, count(ticket_id) AS pending,
        sum(if(ticket_id IS NULL, 0 * n, intercept + slope * length(text))) AS prompt_tokens,
        pending * max(completion) AS completion_tokens
    FROM (SELECT provider, model, variant FROM providers, prompt_templates)
    LEFT JOIN fits USING (provider, model, variant) LEFT JOIN backlog USING (provider, model, variant)
    GROUP BY 1, 2, 3
)
SELECT *, if(trained_on > 0, {COST}, NULL) AS cost_usd FROM forecasts"""
