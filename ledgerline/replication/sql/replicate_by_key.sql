-- The replica, and the trips above its largest id.
select *, false as is_new from trips_replica
union all
select * exclude (contact_phone), true from trips
where coalesce(id > (select max(id) from trips_replica), true)
