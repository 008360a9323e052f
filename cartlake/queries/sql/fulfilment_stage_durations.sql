WITH durations AS (
    SELECT date_trunc('month', purchase_ts)::DATE AS purchase_month,
        unnest(['approval', 'handling', 'transit']) AS stage,
        epoch(unnest([approved_ts - purchase_ts, shipped_ts - approved_ts, delivered_ts - shipped_ts])) / 3600 AS hours
    FROM newest_orders
    WHERE year(purchase_ts) BETWEEN 2016 AND 2025
)
SELECT purchase_month, stage, count(*) AS order_count, avg(hours) AS mean_hours,
    list(hours ORDER BY hours)[(count(*) * 50 + 99) // 100] AS p50_hours,
    list(hours ORDER BY hours)[(count(*) * 90 + 99) // 100] AS p90_hours,
    list(hours ORDER BY hours)[(count(*) * 99 + 99) // 100] AS p99_hours
FROM durations
WHERE hours >= 0
GROUP BY purchase_month, stage
