WITH seen AS (
    SELECT load_no, entity, key, run_date, ingested_at >= since AS is_added
    FROM entity_rows JOIN (VALUES
        (1, TIMESTAMP '-infinity', TIMESTAMP '2017-08-05'),
        (2, TIMESTAMP '2017-08-05', TIMESTAMP '2017-08-11'),
        (3, TIMESTAMP '2017-08-11', TIMESTAMP '2018-06-02'),
        (4, TIMESTAMP '2018-06-02', TIMESTAMP 'infinity')
    ) AS loads(load_no, since, until) ON ingested_at < until
),
stored AS (
    SELECT load_no, entity, key, if(entity = 'geolocation', min(run_date), max(run_date)) AS winner
    FROM seen WHERE key IS NOT NULL GROUP BY load_no, entity, key
),
runs AS (
    SELECT load_no, entity, run_date, count(*) AS run_rows, count(*) FILTER (is_added) AS added_rows
    FROM seen GROUP BY ALL
)
SELECT
    load_no, entity, run_date, if(added_rows = run_rows, 'new', 'grown') AS reason, run_rows, added_rows,
    count(*) FILTER (winner = run_date) AS winning_keys, count(winner) AS table_rows
FROM runs LEFT JOIN stored USING (load_no, entity)
WHERE added_rows > 0
GROUP BY ALL
