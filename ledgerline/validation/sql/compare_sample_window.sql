-- A verdict for each id in the sampled window.
with source as (select * exclude (contact_phone) from trips),
span as (
    select min(id) as low, max(id) as high, greatest(min(id), floor(max(id) / 5)::bigint) as start from trips_replica
),
ids as (
    select id from (select id from source union select id from trips_replica)
    where exists (from span where high - low < 200 or id between start and start + 200)
)
select
    id,
    (select count(*) from trips_replica as replica where replica.id = ids.id) as target_rows,
    case
        when id not in (select id from trips_replica) then 'source_only'
        when id not in (select id from source) then 'target_only'
        when id in (select id from (from trips_replica except from source)) then 'differs'
        else 'equal'
    end as verdict
from ids
