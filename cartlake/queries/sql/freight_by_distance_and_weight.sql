SELECT (floor(km / 250) * 250)::INT AS band_start_km, weight_class, count(*) AS item_count,
    avg(km) AS mean_distance_km, avg(freight) AS mean_freight
FROM routed_items
WHERE freight IS NOT NULL
GROUP BY ALL
