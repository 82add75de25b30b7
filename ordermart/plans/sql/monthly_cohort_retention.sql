SELECT c.cohort_month,
       CAST((year(a.purchase_month) - year(c.cohort_month)) * 12
            + month(a.purchase_month) - month(c.cohort_month) AS INTEGER) AS months_since,
       s.cohort_size,
       CAST(count(*) AS BIGINT) AS active_customers,
       count(*) / s.cohort_size AS retention
FROM (SELECT DISTINCT customer_unique_id,
             CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month
      FROM person_orders) a
JOIN (SELECT customer_unique_id,
             min(CAST(date_trunc('month', order_purchase_date) AS DATE)) AS cohort_month
      FROM person_orders GROUP BY 1) c ON a.customer_unique_id = c.customer_unique_id
JOIN (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size
      FROM (SELECT customer_unique_id,
                   min(CAST(date_trunc('month', order_purchase_date) AS DATE)) AS cohort_month
            FROM person_orders GROUP BY 1) x
      GROUP BY 1) s ON c.cohort_month = s.cohort_month
GROUP BY 1, 2, 3
