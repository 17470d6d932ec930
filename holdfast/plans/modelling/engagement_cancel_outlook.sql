-- The chance of having cancelled after each of 26 weekly steps from each engagement state.
-- uses: weekly_health_snapshots
WITH RECURSIVE weeks AS (
    SELECT
        merchant_id,
        snapshot_date,
        CASE
            WHEN days_since_last_dashboard < 7 THEN 'active'
            WHEN days_since_last_dashboard <= 20 THEN 'cooling'
            ELSE 'silent'
        END AS state
    FROM weekly_health_snapshots
), moves AS (
    SELECT this_week.state, coalesce(next_week.state, 'cancelled') AS target, count(*) AS n
    FROM weeks AS this_week
    LEFT JOIN weeks AS next_week
        ON next_week.merchant_id = this_week.merchant_id
        AND next_week.snapshot_date = this_week.snapshot_date + 7
    WHERE this_week.snapshot_date < '2025-01-27'
    GROUP BY ALL
), steps AS (
    SELECT
        state,
        coalesce(target, state) AS target,
        coalesce(sum(n) OVER (PARTITION BY state), 0)::BIGINT AS n_moves,
        coalesce(n / n_moves, 1) AS chance
    FROM (VALUES ('active'), ('cooling'), ('silent'), ('cancelled')) AS states (state)
    LEFT JOIN moves USING (state)
), outlook (state, weeks_ahead, n_moves, cancel_probability) AS (
    SELECT DISTINCT state, 0, n_moves, (state = 'cancelled')::DOUBLE FROM steps
    UNION ALL
    SELECT steps.state, weeks_ahead + 1, steps.n_moves, sum(chance * cancel_probability)
    FROM steps
    JOIN outlook ON outlook.state = steps.target
    WHERE weeks_ahead < 26
    GROUP BY ALL
)
FROM outlook WHERE weeks_ahead > 0 AND state != 'cancelled'
