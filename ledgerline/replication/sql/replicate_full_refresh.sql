-- All trips without the denied column.
select * exclude (contact_phone) replace (distance_m::bigint as distance_m, duration_s::bigint as duration_s)
from trips
