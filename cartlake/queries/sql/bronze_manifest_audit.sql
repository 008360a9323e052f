WITH loaded AS (
    SELECT source_file, count(*) AS row_count, count(DISTINCT ingested_at) AS load_count
    FROM (
        SELECT source_file, ingested_at FROM entity_rows
        UNION ALL SELECT source_file, ingested_at FROM bronze_category_translation
    )
    GROUP BY ALL
), logged AS (
    SELECT source_file, count(DISTINCT (file_size, file_mod_time)) AS versions FROM bronze_manifest GROUP BY ALL
)
SELECT
    source_file, coalesce(row_count, 0) AS bronze_rows, coalesce(load_count, 0) AS loads,
    coalesce(versions, 0) AS logged_versions,
    CASE WHEN logged_versions = 0 THEN 'unlogged' WHEN loads = 0 THEN 'no_rows'
        WHEN loads > logged_versions THEN 'loaded_twice' WHEN loads < logged_versions THEN 'load_missing'
        ELSE 'ok' END AS status
FROM loaded FULL JOIN logged USING (source_file)
