WITH u AS (
  SELECT DISTINCT * FROM status_updates
  WHERE status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled') AND order_id IN (SELECT order_id FROM shop_orders)),
b AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS before FROM u),
s AS (SELECT *, epoch_us(lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, update_id)) - epoch_us(updated_at) AS d
      FROM b WHERE before IS NULL OR before <> status)
SELECT status, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS stays, count(d) AS ended, avg(d) / 3.6e9 AS mean_hours,
       quantile_disc(d, 0.5) / 3.6e9 AS median_hours, quantile_disc(d, 0.9) / 3.6e9 AS p90_hours
FROM s GROUP BY 1, 2
