-- The levels of the replica in byte order, followed by those that only the trips it lacks have.
with seen as (
    select false as is_later, * from trips_replica
    union all by name
    select true as is_later, * from trips where id not in (select id from trips_replica)
),
cells as (
    from (select is_later, columns('^(rider_id|vehicle_id|city|status)$')::varchar from seen)
    unpivot (level for feature in (rider_id, vehicle_id, city, status))
),
levels as (select feature, level, count(*) as records, bool_and(is_later) as is_new from cells group by feature, level)
select feature, level, row_number() over (partition by feature order by is_new, level) - 1 as level_no, records, is_new
from levels
