-- uses: fct_transfers
WITH sends AS (
    SELECT from_address, date_trunc('week', block_timestamp)::DATE AS week,
           min(week) OVER (PARTITION BY from_address) AS cohort_week
    FROM fct_transfers
    WHERE epoch(block_timestamp) > 0
),
cohorts AS (SELECT cohort_week, count(DISTINCT from_address) AS cohort_size FROM sends GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT from_address) AS active_senders, cohort_size,
       count(DISTINCT from_address) / cohort_size AS retention
FROM sends JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
