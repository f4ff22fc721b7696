WITH named AS (
    SELECT
        *,
        regexp_extract(
            file_name, '(?s)^pollution_data_(.+)_([0-9]{1,18})-([0-9]{1,18})\.parquet$', ['site', 'opens', 'closes']
        ) AS parts
    FROM landing_files
)
SELECT
    file_name,
    CASE WHEN parts.site = '' THEN 'bad_name' WHEN readings IS NULL THEN 'unreadable' ELSE 'loaded' END AS outcome,
    nullif(parts.site, '') AS location,
    try_cast(parts.opens AS BIGINT) AS range_start,
    try_cast(parts.closes AS BIGINT) AS range_end,
    'raw_' || lower(location) AS target_table,
    if(outcome = 'loaded', len(readings), 0) AS rows_loaded
FROM named
