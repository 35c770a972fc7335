WITH done AS (
    SELECT DISTINCT order_sfid, account_sfid, created_ts,
           date_trunc('month', min(created_ts) OVER (PARTITION BY account_sfid))::DATE AS cohort_month
    FROM bronze_order
    WHERE order_status = 'COMPLETED' AND account_sfid IS NOT NULL AND created_ts IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT account_sfid) AS cohort_accounts FROM done GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, created_ts) AS months_since, count() AS orders,
       count(DISTINCT account_sfid) AS active_accounts, cohort_accounts,
       active_accounts / cohort_accounts AS retention
FROM done JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_accounts
