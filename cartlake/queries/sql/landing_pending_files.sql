SELECT
    source_file, entity, run_date, file_size, epoch_ms(file_mod_time_ms) AS file_mod_time,
    if(EXISTS (FROM bronze_manifest m WHERE m.entity = f.entity AND m.source_file = f.source_file), 'changed', 'new')
        AS reason
FROM landing_files f
WHERE NOT EXISTS (
    FROM bronze_manifest m
    WHERE m.entity = f.entity AND m.source_file = f.source_file AND m.file_size = f.file_size
        AND epoch_ms(m.file_mod_time) = f.file_mod_time_ms
)
