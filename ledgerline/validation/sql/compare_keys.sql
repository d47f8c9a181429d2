-- The ids that only the trips or only the replica have.
select 'source_only' as side, id from (select id from trips except select id from trips_replica)
union all
select 'target_only', id from (select id from trips_replica except select id from trips)
