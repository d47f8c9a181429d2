-- One job and one target definition per source table.
with mapped as (
    select *, case
        when data_type in ('integer', 'bigint') then 'bigint'
        when data_type in ('date', 'timestamp without time zone') then 'timestamp'
        when data_type in ('jsonb', 'polygon') then 'varchar(max)'
        when data_type in ('text', 'character varying', 'numrange') then 'varchar(4000)'
        when data_type in ('varchar', 'ARRAY') then 'varchar'
        when data_type = 'numeric' then 'numeric(38, 6)'
        when data_type in ('boolean', 'double precision') then data_type
    end as target_type
    from column_catalog
    where system_name = 'source'
),
jobs as (
    select
        tbl_name,
        if(bool_or(col_name = 'id'), 'id', 'default_key') as key_col,
        coalesce(
            string_agg(col_name, ', ' order by col_name) filter (col_name in ('created_at', 'updated_at')), ''
        ) as timestamp_col,
        if(timestamp_col = '', 'primary_key', 'timestamp') as cdc_type,
        if(timestamp_col = '', 'full', 'incr') as etl_mode,
        case when count(target_type) = count(*)
            then list(col_name || ' ' || target_type order by ordinal_position, col_name)
        end as target_columns
    from mapped
    group by tbl_name
)
select
    *,
    format(
        'source_system:source;source_object:{0};target_system:warehouse;target_object:{0};'
            || 'key_col:{1};timestamp_col:{2};cdc_type:{3};etl_mode:{4}',
        tbl_name, key_col, timestamp_col, cdc_type, etl_mode
    ) as job_argument
from jobs
