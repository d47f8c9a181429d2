-- The distinct rows that only the trips or only the replica have.
with source as (select * exclude (contact_phone) from trips)
select 'source_only' as side, *, id not in (select id from trips_replica) as id_missing
from (from source except from trips_replica)
union all
select 'target_only', *, id not in (select id from source)
from (from trips_replica except from source)
