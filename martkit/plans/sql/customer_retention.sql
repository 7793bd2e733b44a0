-- Customers of each first month who order in each later month.
WITH active AS (
  SELECT DISTINCT customer_id, left(created_on, 7) AS month FROM header_snapshots
  WHERE customer_id IS NOT NULL AND regexp_full_match(created_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
firsts AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id),
cohorts AS (SELECT first_month, count(*) AS n FROM firsts GROUP BY first_month)
SELECT first_month, month, count(*) AS active_customers, any_value(n) AS cohort_customers, count(*) / any_value(n) AS retention
FROM active JOIN firsts USING (customer_id) JOIN cohorts USING (first_month) GROUP BY first_month, month
