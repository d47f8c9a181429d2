-- The replication jobs of the source tables that have none yet and whose types the warehouse knows.
with tables as (
    select
        tbl_name,
        if(bool_or(col_name = 'id'), 'id', 'default_key') as key_col,
        string_agg(col_name, ', ' order by col_name) filter (where col_name in ('created_at', 'updated_at')) as times
    from column_catalog
    where system_name = 'source'
    group by tbl_name
    having bool_and(data_type in (
        'integer', 'bigint', 'numeric', 'boolean', 'date', 'text', 'varchar', 'jsonb', 'polygon', 'numrange', 'ARRAY',
        'character varying', 'double precision', 'timestamp without time zone'
    ))
)
select
    tbl_name,
    (select coalesce(max(job_id), 0) from job_defs) + row_number() over (order by tbl_name) as job_id,
    'na' as region_code,
    'data_replication_' || tbl_name as job_name,
    '0' as schedule_id,
    '20' as priority_value,
    '127.0.0.1' as server_node,
    '0' as hold_flag,
    'Package' as job_type,
    'data_mover' as job_command,
    concat(
        'source_system:source;source_object:', tbl_name, ';target_system:warehouse;target_object:', tbl_name,
        ';key_col:', key_col, ';timestamp_col:', times,
        if(times is null, ';cdc_type:primary_key;etl_mode:full', ';cdc_type:timestamp;etl_mode:incr')
    ) as job_argument,
    '{"datafile_loc": ""}' as system_parameter
from tables
anti join job_defs as named on named.job_name = 'data_replication_' || tbl_name
anti join job_defs as older on older.job_name = 'replicate_' || tbl_name
