-- Row counts of each day of trips that both systems have.
with source as (
    select 'trips_' || coalesce(strftime(created_at, '%Y%m%d'), 'undated') as table_name, count(*) as source_rows
    from trips group by 1
),
warehouse as (
    select 'trips_' || coalesce(strftime(created_at, '%Y%m%d'), 'undated') as table_name, count(*) as warehouse_rows
    from trips_replica group by 1
)
select
    *,
    source_rows - warehouse_rows as difference,
    count(*) over () as tables_total,
    count(*) filter (source_rows = warehouse_rows) over () as tables_matching,
    count(*) filter (source_rows <> warehouse_rows) over () as tables_mismatching
from source join warehouse using (table_name)
