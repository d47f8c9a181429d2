-- The columns of three targets and their empty stage tables, under the warehouse's types.
WITH filled AS (
    SELECT 'trips' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM trips) ON COLUMNS(*))
    UNION ALL SELECT 'job_runs', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM job_runs) ON COLUMNS(*))
    UNION ALL SELECT 'stock_bars', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM stock_bars) ON COLUMNS(*))
), sizes AS (
    SELECT 'trips' AS table_name, count(DISTINCT coalesce(strftime(created_at, '%Y-%m'), 'undated')) AS partition_count,
           count(*) AS row_count
    FROM trips
    UNION ALL SELECT 'job_runs', 0, count(*) FROM job_runs
    UNION ALL SELECT 'stock_bars', 0, count(*) FROM stock_bars
), targets AS (
    SELECT listed.table_name, column_name, ordinal_position,
           CASE WHEN data_type IN ('INTEGER', 'BIGINT') THEN 'bigint'
                WHEN data_type LIKE 'DECIMAL%' THEN 'decimal(38,6)'
                WHEN data_type IN ('DATE', 'TIMESTAMP') THEN 'timestamp_ntz'
                WHEN data_type = 'VARCHAR' THEN 'string'
                ELSE lower(data_type) END AS data_type,
           false AS is_partition, partition_count, row_count, value AS filled_values
    FROM information_schema.columns listed
    JOIN filled ON (filled.table_name, name) = (listed.table_name, column_name)
    JOIN sizes ON sizes.table_name = listed.table_name
)
FROM targets
UNION ALL
SELECT 'stage_' || table_name, column_name, ordinal_position, data_type, false, 0, 0, 0 FROM targets
UNION ALL
SELECT 'trips', 'created_month', max(ordinal_position) + 1, 'string', true,
       max(partition_count), max(row_count), max(row_count)
FROM targets WHERE table_name = 'trips'
