-- Each rider's most recently changed rows.
with newest as (
    select rider_id, id, status, fare, coalesce(updated_at, created_at) as changed_at
    from trips_replica
    where rider_id is not null and changed_at is not null
    qualify rank() over (partition by rider_id order by changed_at desc) = 1
)
select *, count(*) over (partition by rider_id) as tied_rows, id = max(id) over (partition by rider_id) as is_last
from newest
