-- The population stability index of each feature in each month after the baseline.
-- uses: cohort_values
WITH dated AS (
    SELECT
        feature,
        round(value, 6) AS rounded,
        install_date < '2024-09-01' AS is_baseline,
        if(is_baseline, NULL, date_trunc('month', install_date)::DATE) AS install_month
    FROM cohort_values
), binned AS (
    SELECT
        *,
        count(rounded) FILTER (is_baseline) OVER (PARTITION BY feature) AS known,
        count(rounded) FILTER (is_baseline) OVER (
            PARTITION BY feature ORDER BY rounded RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) AS smaller,
        if(rounded IS NULL, 5, least(4, 5 * smaller // greatest(known, 1))) AS own_bin
    FROM dated
), shares AS (
    SELECT
        feature, install_month, is_baseline, bin,
        count(*) AS n,
        (count(*) FILTER (own_bin = bin) + 0.5) / (n + 3) AS share
    FROM (SELECT *, unnest(range(6)) AS bin FROM binned)
    GROUP BY feature, install_month, is_baseline, bin
)
SELECT
    later.install_month,
    feature,
    later.n,
    baseline.n AS n_baseline,
    sum((later.share - baseline.share) * ln(later.share / baseline.share)) AS psi
FROM shares AS later
JOIN shares AS baseline USING (feature, bin)
WHERE baseline.is_baseline AND NOT later.is_baseline
GROUP BY ALL
