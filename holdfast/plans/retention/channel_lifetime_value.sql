-- The chance of still paying on each of the first 365 days, added up per channel. A day's hazard is
-- the channel's own, or else that of all channels, or else the mean over all observed days.
-- uses: pro_periods
WITH firsts AS (
    SELECT
        acquisition_channel,
        monthly_price,
        (least(end_ts::DATE, DATE '2025-02-01') - start_ts::DATE)::INT AS duration,
        coalesce(end_ts < '2025-02-01', false) AS cancelled
    FROM pro_periods
    JOIN dim_merchants USING (merchant_id)
    WHERE period_no = 1 AND start_ts < '2025-02-01'
), counts AS (
    SELECT
        acquisition_channel,
        day_no,
        count(*) AS n,
        max(duration) AS longest,
        avg(monthly_price) AS price,
        count(*) FILTER (cancelled AND duration = day_no) AS lost,
        nullif(count(*) FILTER (duration >= day_no), 0) AS at_risk
    FROM (SELECT *, unnest(range(365)) AS day_no FROM firsts)
    GROUP BY ALL
), hazards AS (
    SELECT *, coalesce(
        lost / at_risk,
        sum(lost) OVER (PARTITION BY day_no) / sum(at_risk) OVER (PARTITION BY day_no),
        (SELECT count(*) FILTER (cancelled) / sum(duration + 1) FROM firsts)
    ) AS hazard
    FROM counts
), daily AS (
    SELECT *, product(1 - hazard) OVER (PARTITION BY acquisition_channel ORDER BY day_no) AS paying
    FROM hazards
)
SELECT
    acquisition_channel,
    max(n) AS n_subscriptions,
    max(longest) AS longest_observed_days,
    max(price) AS monthly_price,
    sum(paying) AS expected_paid_days,
    sum(paying) * max(price) / 30 AS expected_revenue
FROM daily
GROUP BY acquisition_channel
