-- Nine by nine points around each listed location.
with entries as (
    select unnest(try_cast(body as json) -> '$.properties[*]') as entry
    from api_responses where endpoint = 'property_search'
),
starts as (
    select distinct
        try_cast((entry -> 'latitude')::varchar as double) as start_latitude,
        try_cast((entry -> 'longitude')::varchar as double) as start_longitude
    from entries where start_latitude is not null and start_longitude is not null
),
lines as (select *, unnest(range(-4, 5))::int as lat_step from starts),
points as (select *, unnest(range(-4, 5))::int as lon_step from lines)
select *, start_latitude + 0.04::double * lat_step as latitude, start_longitude + 0.04::double * lon_step as longitude
from points
