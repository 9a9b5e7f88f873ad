WITH dated AS (
    SELECT *, if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d'), try_cast(order_date AS DATE), NULL) AS order_day
    FROM shop_orders
),
visits AS (
    SELECT customer_id, order_day, min(order_day) OVER (PARTITION BY customer_id) AS first_day
    FROM dated WHERE customer_id IS NOT NULL AND order_day IS NOT NULL
),
cells AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort_month, date_diff('month', first_day, order_day) AS months_later,
        count(DISTINCT customer_id) AS active_customers
    FROM visits GROUP BY 1, 2
)
SELECT *, first_value(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_later) AS cohort_size,
    active_customers / cohort_size AS retention
FROM cells
