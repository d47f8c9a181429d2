-- The replica after the trips created or updated since the last load have replaced their old rows.
with extracted as (
    select * exclude (contact_phone) from trips
    where created_at >= timestamp '2024-05-01' or updated_at >= timestamp '2024-05-01'
)
select * from trips_replica where id not in (select id from extracted)
union all
select * from extracted
