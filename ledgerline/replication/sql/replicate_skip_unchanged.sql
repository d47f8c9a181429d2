-- Per day of trips, whether source and replica hold the same set of rows.
with source as (select * exclude (contact_phone) from trips),
marked as (
    select created_at, 'previous' as side from trips_replica
    union all select created_at, 'current' from source
    union all select created_at, 'differs' from (from source except from trips_replica)
    union all select created_at, 'differs' from (from trips_replica except from source)
)
select
    'trips_' || coalesce(strftime(created_at, '%Y%m%d'), 'undated') as table_name,
    count(*) filter (side = 'previous') as previous_rows,
    count(*) filter (side = 'current') as current_rows,
    if(bool_or(side = 'differs'), 'loaded', 'skipped') as action
from marked
group by 1
