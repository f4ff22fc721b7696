-- uses: site_list_import, read_cursor
SELECT
    location, latitude, longitude,
    cursor AS range_start,
    1710460800::BIGINT AS range_end,
    from_default,
    'pollution_data_' || location || '_' || range_start || '-' || range_end || '.parquet' AS file_name
FROM site_list_import JOIN read_cursor USING (location)
WHERE status = 'ok' AND range_start < range_end
