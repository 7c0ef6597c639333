-- Rows, null cells and the latest time of each table and tenant.
WITH all_rows AS (
    SELECT 'nonprofits' AS table_name, nonprofit_id,
           list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells,
           NULL::TIMESTAMPTZ AS latest_at
    FROM nonprofits
    UNION ALL
    SELECT 'nonprofit_control_segment' AS table_name, nonprofit_id,
           list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells,
           last_running_at AS latest_at
    FROM nonprofit_control_segment
    UNION ALL
    SELECT 'supporter_segments' AS table_name, nonprofit_id,
           list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells,
           greatest(status_at, updated_at) AS latest_at
    FROM supporter_segments
    UNION ALL
    SELECT 'segmented_supporter' AS table_name, nonprofit_id,
           list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells,
           created_at AS latest_at
    FROM segmented_supporter
    UNION ALL
    SELECT 'segmented_supporter_read' AS table_name, nonprofit_id,
           list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells,
           created_at AS latest_at
    FROM segmented_supporter_read
)
SELECT table_name, nonprofit_id, count(*) AS row_count,
       sum(len(cells) - list_count(cells))::BIGINT AS null_cells, max(latest_at) AS latest_at
FROM all_rows
GROUP BY ALL
