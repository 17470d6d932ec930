-- The net gain of contacting the riskiest usable merchants: 10 per contact against a fifth of the
-- churners reached paying 29 for six more months.
-- uses: early_risk_scores, leak_free_cohort
WITH running AS (
    SELECT
        risk,
        count(*) OVER ranking AS n_contacted,
        count(*) FILTER (churn_by_90 = 1) OVER ranking AS n_churners_reached,
        ceil(100 * n_contacted / count(*) OVER ())::INT AS top_percent
    FROM early_risk_scores
    SEMI JOIN (FROM leak_free_cohort WHERE status = 'usable') USING (merchant_id)
    WINDOW ranking AS (ORDER BY risk DESC, merchant_id)
), cuts AS (
    SELECT DISTINCT ON (top_percent)
        top_percent,
        risk AS threshold,
        n_contacted,
        n_churners_reached,
        (n_churners_reached * 0.2 * 6 * 29 - n_contacted * 10)::DOUBLE AS net_gain
    FROM running
    ORDER BY n_contacted DESC
)
SELECT
    *,
    net_gain > 0 AND top_percent = first(top_percent) OVER (ORDER BY net_gain DESC, top_percent)
        AS is_best
FROM cuts
