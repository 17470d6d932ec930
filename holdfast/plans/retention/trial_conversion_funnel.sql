-- Merchants that installed, then tried, then upgraded, then cancelled.
-- uses: clean_subscription_events
WITH histories AS (
    SELECT
        merchant_id,
        min(event_timestamp) FILTER (event_type = 'trial_start') AS trial,
        list(event_timestamp) FILTER (event_type = 'upgrade_pro') AS upgrades,
        max(event_timestamp) FILTER (event_type = 'cancel') AS last_cancel
    FROM clean_subscription_events
    GROUP BY merchant_id
), journeys AS (
    SELECT *, list_min([upgrade FOR upgrade IN upgrades IF upgrade >= trial]) AS converted
    FROM dim_merchants
    LEFT JOIN histories USING (merchant_id)
)
SELECT
    date_trunc('month', install_date)::DATE AS install_month,
    acquisition_channel,
    count(*) AS n_installed,
    count(trial) AS n_trial,
    count(converted) AS n_upgraded,
    count(*) FILTER (last_cancel >= converted) AS n_cancelled,
    n_upgraded / nullif(n_trial, 0) AS conversion_rate,
    median(converted::DATE - install_date) AS median_days_to_upgrade
FROM journeys
GROUP BY install_month, acquisition_channel
