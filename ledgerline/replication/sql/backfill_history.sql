-- Every trip with the bounds of its id range.
select
    * exclude (contact_phone) replace (distance_m::bigint as distance_m, duration_s::bigint as duration_s),
    min(id) over () + (id - min(id) over ()) // 200000 * 200000 as range_lo,
    least(range_lo + 199999, max(id) over ()) as range_hi
from trips
