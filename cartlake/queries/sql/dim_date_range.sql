SELECT
    date_key, year(date_key)::INT AS year, month(date_key)::INT AS month, day(date_key)::INT AS day,
    quarter(date_key)::INT AS quarter, (dayofweek(date_key) + 1)::INT AS day_of_week, dayname(date_key) AS day_name,
    isodow(date_key) >= 6 AS is_weekend, month(date_key) >= 11 AS is_holiday_season
FROM (
    SELECT unnest(generate_series(
        make_date(least(min(year(purchase_ts)), 2016), 1, 1),
        make_date(greatest(max(year(purchase_ts)), 2025), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS date_key
    FROM newest_orders
)
