SELECT cohort_month, CAST(count(DISTINCT person) AS BIGINT) AS persons,
       CAST(count(DISTINCT CASE WHEN days IS NOT NULL THEN person END) AS BIGINT) AS repeat_persons,
       CAST(count(days) AS BIGINT) AS intervals, avg(days) AS avg_days,
       CAST(median(days) AS DOUBLE) AS median_days
FROM (SELECT person, CAST(date_trunc('month', min(d) OVER (PARTITION BY person)) AS DATE) AS cohort_month,
             date_diff('day', lag(d) OVER (PARTITION BY person ORDER BY d, order_id), d) AS days
      FROM (SELECT c.customer_unique_id AS person, o.order_id, min(o.order_purchase_date) AS d
            FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id GROUP BY ALL))
GROUP BY cohort_month
