-- Recurring revenue won, won back and lost in each month.
-- uses: period_months
SELECT
    month_start,
    sum(if(open_at_start, monthly_price, 0)) AS opening_mrr,
    sum(if(starts AND period_no = 1, monthly_price, 0)) AS new_mrr,
    sum(if(starts AND period_no > 1, monthly_price, 0)) AS returning_mrr,
    sum(if(ends, monthly_price, 0)) AS churned_mrr,
    sum(if(open_at_close, monthly_price, 0)) AS closing_mrr,
    count(*) FILTER (open_at_close) AS n_closing
FROM period_months
GROUP BY month_start
