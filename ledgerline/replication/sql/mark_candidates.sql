-- Fill and span of the key and the change times, in source and replica.
with both_tables as (
    select 'trips' as table_name, id, created_at, updated_at from trips
    union all select 'trips_replica', id, created_at, updated_at from trips_replica
)
select
    table_name, 'id' as column_name, count(*) as row_count, count(id) as filled_rows,
    min(id)::varchar as lowest, max(id)::varchar as highest
from both_tables
group by table_name
union all
select
    table_name, column_name, count(*), count(moment),
    strftime(min(moment), '%Y-%m-%d %H:%M:%S.%f'), strftime(max(moment), '%Y-%m-%d %H:%M:%S.%f')
from both_tables unpivot include nulls (moment for column_name in (created_at, updated_at))
group by table_name, column_name
