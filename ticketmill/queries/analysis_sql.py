"""DuckDB definitions of the analysis queries. They pair rows up freely, as a check on the shortcuts."""

from ticketmill.queries.common_sql import (
    ANSWERS,
    TOTAL_TOKENS,
    casefold_sql,
    matches,
    strip_sql,
    utc_date_sql,
)

_PREDICTED = casefold_sql("pred_category")

CATEGORY_PRECISION_RECALL = f"""
WITH {ANSWERS}, categories AS (
    SELECT DISTINCT provider, model, variant, {casefold_sql("true_category")} AS category FROM scored
), counts AS (
    SELECT provider, model, variant, category, count(*) FILTER ({casefold_sql("true_category")} = category) AS actual,
        count(*) FILTER ({_PREDICTED} = category) AS predicted,
        count(*) FILTER (correct AND {_PREDICTED} = category) AS hits
    FROM categories JOIN scored USING (provider, model, variant) GROUP BY 1, 2, 3, 4
)
SELECT *, hits / nullif(predicted, 0) AS category_precision, hits / actual AS category_recall,
    2 * hits / (actual + predicted) AS f1
FROM counts"""

PRIORITY_ERRORS = f"""
WITH {ANSWERS}, levels AS (
    SELECT provider, model, variant, {casefold_sql("true_priority")} AS label,
        list_position(['low', 'medium', 'high', 'critical'], label) AS truth,
        list_position(['low', 'medium', 'high', 'critical'], {casefold_sql("pred_priority")}) AS guess
    FROM scored
)
SELECT provider, model, variant, label AS true_priority, count(*) AS results,
    count(*) FILTER (guess = truth) AS matched, count(*) FILTER (guess < truth) AS too_low,
    count(*) FILTER (guess > truth) AS too_high, count(*) FILTER (guess IS NULL) AS unreadable
FROM levels WHERE truth IS NOT NULL GROUP BY ALL"""

ACCURACY_BY_SLICE = f"""
WITH {ANSWERS}
SELECT provider, model, variant, slice, if(contains(slice, 'source'), source, NULL) AS source,
    CASE WHEN NOT contains(slice, 'length') THEN NULL WHEN length(text) < 100 THEN 'short'
        WHEN length(text) < 300 THEN 'medium' ELSE 'long' END AS length_band,
    count(*) AS results, avg(correct::INT) AS accuracy, avg(escalated) AS escalation_rate
FROM scored, (VALUES ('all'), ('source'), ('length'), ('source_length')) AS slices(slice)
GROUP BY 1, 2, 3, 4, 5, 6"""

RELABEL_IMPACT = f"""
WITH {ANSWERS}, corrections AS (
    SELECT ticket_id, true_category AS correction FROM ticket_feed WHERE true_category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
), both_labels AS (
    SELECT *, coalesce(correction, true_category) AS corrected FROM scored LEFT JOIN corrections USING (ticket_id)
)
SELECT provider, model, variant, count(*) AS results,
    count(*) FILTER (NOT {matches("corrected", "true_category")}) AS relabelled,
    avg(correct::INT) AS accuracy_before, avg({matches("pred_category", "corrected")}::INT) AS accuracy_after
FROM both_labels GROUP BY ALL"""

WEEKLY_PREDICTION_DRIFT = f"""
WITH {ANSWERS}, counts AS (
    SELECT provider, model, variant, date_trunc('week', {utc_date_sql("created_at")})::DATE AS week_start,
        {_PREDICTED} AS label, count(*) AS n
    FROM scored WHERE created_at IS NOT NULL AND pred_category IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT *, coalesce(n, 0) / sum(n) OVER (PARTITION BY provider, model, variant, week_start) AS part
    FROM (SELECT DISTINCT provider, model, variant, week_start FROM counts)
    JOIN (SELECT DISTINCT provider, model, variant, label FROM counts) USING (provider, model, variant)
    LEFT JOIN counts USING (provider, model, variant, week_start, label)
), moves AS (
    SELECT *, abs(part - lag(part) OVER (PARTITION BY provider, model, variant, label ORDER BY week_start)) AS moved
    FROM grid
)
SELECT provider, model, variant, week_start, sum(n)::BIGINT AS results,
    first(label ORDER BY part DESC, label) AS top_category, max(part) AS top_share, sum(moved) / 2 AS drift
FROM moves GROUP BY ALL"""

BOILERPLATE_EFFECT = rf"""
WITH {ANSWERS}, pieces AS (
    SELECT id AS ticket_id, unnest(regexp_split_to_array(text, '[.!?\r\n]')) AS piece FROM tickets
), sentences AS (
    SELECT DISTINCT ticket_id, {strip_sql("piece")} AS sentence FROM pieces
)
SELECT sentence, count(DISTINCT ticket_id) AS tickets, count(id) AS results,
    count(id) FILTER ({_PREDICTED} = 'technical issue') / nullif(count(id), 0) AS predicted_technical,
    count(id) FILTER ({casefold_sql("true_category")} = 'technical issue') / nullif(count(id), 0) AS truly_technical
FROM sentences LEFT JOIN scored USING (ticket_id) WHERE sentence <> '' GROUP BY sentence
HAVING count(DISTINCT ticket_id) >= greatest(2, (SELECT count(*) FROM tickets) / 100)"""

PAIRED_VARIANT_TEST = f"""
WITH {ANSWERS}, counts AS (
    SELECT provider, model, count(*) AS pairs, count(*) FILTER (z.correct AND f.correct) AS both_correct,
        count(*) FILTER (z.correct > f.correct) AS only_zero_shot,
        count(*) FILTER (z.correct < f.correct) AS only_few_shot
    FROM scored z JOIN scored f USING (ticket_id, provider, model)
    WHERE z.variant = 'zero_shot' AND f.variant = 'few_shot' GROUP BY ALL
)
SELECT *, 100 * (only_few_shot - only_zero_shot) / pairs AS delta_points,
    pow(only_few_shot - only_zero_shot, 2) / nullif(only_few_shot + only_zero_shot, 0) AS chi_square,
    coalesce(chi_square > 3.841459, false) AS significant
FROM counts"""

CASCADE_EVALUATION = f"""
WITH {ANSWERS}, costed AS (SELECT *, {TOTAL_TOKENS} AS spent FROM scored), routed AS (
    SELECT provider, model,
        CASE WHEN z.confidence >= 0.7 THEN 'zero_shot' WHEN f.confidence >= 0.7 THEN 'few_shot'
            ELSE 'human' END AS route,
        CASE route WHEN 'zero_shot' THEN z.correct WHEN 'few_shot' THEN f.correct END AS hit,
        z.spent + if(route = 'zero_shot', 0, coalesce(f.spent, 0)) AS total
    FROM (FROM costed WHERE variant = 'zero_shot') z
    LEFT JOIN (FROM costed WHERE variant = 'few_shot') f USING (ticket_id, provider, model)
)
SELECT provider, model, route, count(*) AS tickets, avg(hit::INT) AS accuracy, sum(total)::BIGINT AS tokens
FROM routed GROUP BY ALL"""

COST_ACCURACY_FRONTIER = f"""
WITH {ANSWERS}, totals AS (
    SELECT provider, model, variant, count(*) AS n, count(*) FILTER (correct) AS hits,
        coalesce(sum(prompt_tokens), 0) AS prompted, coalesce(sum(completion_tokens), 0) AS completed
    FROM scored GROUP BY ALL
), priced AS (
    SELECT profile, provider, model, variant, hits / n AS accuracy,
        prompted / n / 1000 * prompt_rate + completed / n / 1000 * completion_rate AS avg_cost_usd,
        avg_cost_usd * n / nullif(hits, 0) AS cost_per_correct_usd
    FROM totals, cost_profiles
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM priced o WHERE o.profile = p.profile AND o.accuracy >= p.accuracy
        AND o.avg_cost_usd <= p.avg_cost_usd AND (o.accuracy > p.accuracy OR o.avg_cost_usd < p.avg_cost_usd)
) AS on_frontier
FROM priced p"""

CONFIDENCE_CALIBRATION = f"""
WITH {ANSWERS}, banded AS (
    SELECT *, if(confidence BETWEEN 0 AND 1, len(list_filter(range(1, 10), lambda b: confidence >= b / 10)), -1)::INT
        AS band
    FROM scored
)
SELECT provider, model, variant, band, count(*) AS results, avg(correct::INT) AS accuracy,
    avg(confidence) FILTER (band >= 0) AS avg_confidence
FROM banded GROUP BY 1, 2, 3, 4"""

CONFIDENCE_AUC = f"""
WITH {ANSWERS}, levels AS (
    SELECT provider, model, variant, confidence, count(*) FILTER (correct) AS hits,
        count(*) FILTER (NOT correct) AS misses
    FROM scored WHERE confidence IS NOT NULL GROUP BY ALL
)
SELECT provider, model, variant, (sum(a.hits) FILTER (a.confidence = b.confidence))::BIGINT AS correct,
    (sum(a.misses) FILTER (a.confidence = b.confidence))::BIGINT AS wrong,
    sum(a.hits * b.misses * (1 + sign(a.confidence - b.confidence))) / nullif(2 * sum(a.hits * b.misses), 0) AS auc
FROM levels a JOIN levels b USING (provider, model, variant) GROUP BY ALL"""

ESCALATION_THRESHOLD_SWEEP = f"""
WITH {ANSWERS}, swept AS (
    SELECT *, coalesce(confidence, 0) < pct / 100 AS passed_on FROM scored, range(0, 101, 5) AS thresholds(pct)
)
SELECT provider, model, variant, pct::INT AS threshold_pct, count(*) FILTER (passed_on) AS escalations,
    avg(passed_on::INT) AS escalation_rate, avg(correct::INT) FILTER (NOT passed_on) AS kept_accuracy,
    avg(passed_on::INT) FILTER (NOT correct) AS errors_caught
FROM swept GROUP BY ALL"""

MAJORITY_VOTE_TRIAGE = f"""
WITH {ANSWERS}, tallied AS (
    SELECT ticket_id, {_PREDICTED} AS voted_category, count(*) AS votes,
        (sum(count(*)) OVER (PARTITION BY ticket_id))::BIGINT AS voters, correct
    FROM scored WHERE pred_category IS NOT NULL GROUP BY 1, 2, 5
)
SELECT *, NOT correct AND voters >= 3 AND votes = voters AS suspect_label FROM tallied
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY votes DESC, voted_category) = 1"""

EXPERIMENT_AGREEMENT = f"""
WITH {ANSWERS}, votes AS (
    SELECT ticket_id, provider || ':' || model || ':' || variant AS experiment, {_PREDICTED} AS label
    FROM latest WHERE pred_category IS NOT NULL
), paired AS (
    SELECT a.experiment AS experiment_a, b.experiment AS experiment_b, a.label AS label_a, b.label AS label_b
    FROM votes a JOIN votes b USING (ticket_id) WHERE a.experiment < b.experiment
), expected AS (
    SELECT experiment_a, experiment_b, sum(a.n * b.n) AS alike
    FROM (SELECT experiment_a, experiment_b, label_a AS label, count(*) AS n FROM paired GROUP BY ALL) a
    JOIN (SELECT experiment_a, experiment_b, label_b AS label, count(*) AS n FROM paired GROUP BY ALL) b
        USING (experiment_a, experiment_b, label)
    GROUP BY ALL
)
SELECT experiment_a, experiment_b, count(*) AS shared_tickets, avg((label_a = label_b)::INT) AS agreement,
    coalesce(max(alike), 0) / (count(*) * count(*)) AS chance,
    (agreement - chance) / nullif(1 - chance, 0) AS kappa
FROM paired LEFT JOIN expected USING (experiment_a, experiment_b) GROUP BY 1, 2"""
