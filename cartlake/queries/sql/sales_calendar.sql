SELECT
    date_key, year(date_key)::INT AS year, month(date_key)::INT AS month, day(date_key)::INT AS day,
    quarter(date_key)::INT AS quarter, (dayofweek(date_key) + 1)::INT AS day_of_week, dayname(date_key) AS day_name,
    isodow(date_key) >= 6 AS is_weekend, month(date_key) >= 11 AS is_holiday_season,
    count(order_id) AS item_count, count(DISTINCT order_id) AS order_count, coalesce(sum(total), 0)::DOUBLE AS revenue
FROM (SELECT unnest(range(DATE '2016-01-01', DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS date_key)
LEFT JOIN sold_items USING (date_key)
GROUP BY date_key
