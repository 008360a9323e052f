SELECT *, row_count / avg(row_count) OVER (
    PARTITION BY entity ORDER BY run_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
) AS volume_ratio
FROM (
    SELECT entity, run_date, count(*) AS row_count,
        count(DISTINCT key) FILTER (run_date = first_run) AS new_keys,
        count(DISTINCT key) FILTER (run_date > first_run) AS resent_keys
    FROM (SELECT *, min(run_date) OVER (PARTITION BY entity, key) AS first_run FROM entity_rows)
    GROUP BY ALL
)
