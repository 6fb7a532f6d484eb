"""DuckDB SQL equivalents of the reporting queries."""

from ticketmill.queries.common_sql import ANSWERS, COST, METRIC_COLUMNS, TOTAL_TOKENS

LABELED_RESULTS = f"""
WITH {ANSWERS}
SELECT ticket_id, id, variant, provider, model, pred_category, pred_priority, pred_sentiment, confidence,
    escalated, latency_ms, prompt_tokens, completion_tokens, true_category, true_priority,
    correct AS category_correct, priority_correct
FROM labeled"""

SCORED_RESULTS = f"""
WITH {ANSWERS}
SELECT id AS result_id, ticket_id, provider || ':' || model || ':' || variant AS experiment,
    correct AS category_correct, priority_correct, {TOTAL_TOKENS} AS total_tokens, {COST} AS estimated_cost_usd
FROM labeled"""

VARIANT_METRICS = f"WITH {ANSWERS} SELECT provider, model, variant, {METRIC_COLUMNS} FROM labeled GROUP BY 1, 2, 3"

CATEGORY_METRICS = f"""
WITH {ANSWERS}
SELECT provider, model, true_category, variant, count(*) AS tickets, avg(correct::INT) AS category_accuracy,
    avg(confidence) AS avg_confidence
FROM labeled GROUP BY ALL"""

PREDICTION_DISTRIBUTION = f"""
WITH {ANSWERS}
SELECT provider, model, variant, pred_category, count(*) AS tickets,
    count(*) / sum(count(*)) OVER (PARTITION BY provider, model, variant) AS share,
    row_number() OVER (PARTITION BY provider, model, variant ORDER BY count(*) DESC, pred_category)::INT
        AS pred_rank
FROM labeled WHERE pred_category IS NOT NULL GROUP BY 1, 2, 3, 4"""

CONFUSION_MATRIX = f"""
WITH {ANSWERS}
SELECT provider, model, variant, true_category, pred_category, count(*) AS tickets, row_number() OVER (
    PARTITION BY provider, model, variant, true_category ORDER BY count(*) DESC, pred_category)::INT AS pred_rank
FROM labeled WHERE pred_category IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""

AB_DELTA = f"""
WITH metrics AS ({VARIANT_METRICS})
SELECT provider, model, z.category_accuracy AS zero_shot_accuracy, f.category_accuracy AS few_shot_accuracy,
    z.avg_tokens AS zero_shot_tokens, f.avg_tokens AS few_shot_tokens,
    100 * (f.category_accuracy - z.category_accuracy) AS accuracy_delta_points,
    f.avg_tokens - z.avg_tokens AS token_delta
FROM metrics z JOIN metrics f USING (provider, model) WHERE z.variant = 'zero_shot' AND f.variant = 'few_shot'"""

MAJORITY_BASELINE = f"""
WITH {ANSWERS}
SELECT true_category, count(*) AS category_results, (sum(count(*)) OVER ())::BIGINT AS all_results,
    count(*) / sum(count(*)) OVER () AS baseline_accuracy
FROM labeled WHERE pred_category IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""
