-- Customers per week of first order, and how many of them ordered in each week since.
WITH weekly AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', order_date) AS DATE) AS week FROM shop_orders),
firsts AS (SELECT customer_id, min(week) AS cohort_week FROM weekly GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week),
weeks AS (SELECT unnest(range((SELECT date_diff('day', min(week), max(week)) // 7 + 1 FROM weekly))) AS weeks_later)
SELECT s.cohort_week, CAST(w.weeks_later AS INT) AS weeks_later, s.cohort_size,
       (SELECT count(*) FROM firsts f JOIN weekly k USING (customer_id)
        WHERE f.cohort_week = s.cohort_week AND date_diff('day', s.cohort_week, k.week) = 7 * w.weeks_later) AS active_customers
FROM sizes s JOIN weeks w ON date_diff('day', s.cohort_week, (SELECT max(week) FROM weekly)) >= 7 * w.weeks_later
