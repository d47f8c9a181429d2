-- Type and size of each column at the source and in the warehouse.
with source as (
    select
        tbl_name,
        col_name,
        lower(trim(split_part(data_type, '(', 1), ' ')) as source_type,
        if(source_type = 'integer', numeric_precision, max_chars)::varchar as source_length,
        numeric_scale::varchar as source_scale
    from column_catalog where system_name = 'source'
),
warehouse as (
    select
        tbl_name,
        col_name,
        lower(trim(split_part(data_type, '(', 1), ' ')) as warehouse_type,
        nullif(trim(regexp_extract(data_type, '\(([^,)]*)', 1), ' '), '') as warehouse_length,
        nullif(trim(regexp_extract(data_type, '\([^,)]*,([^,)]*)', 1), ' '), '') as warehouse_scale
    from column_catalog where system_name = 'warehouse' and not contains(col_name, '_sdc_')
)
select *, case
    when warehouse_type is null then 'source_only'
    when source_type is null then 'warehouse_only'
    when source_type <> warehouse_type then 'type_differs'
    when source_length <> warehouse_length or source_scale <> warehouse_scale then 'size_differs'
    else 'same'
end as verdict
from source full join warehouse using (tbl_name, col_name)
