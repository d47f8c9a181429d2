-- The properties of all search result pages.
with listings as (
    select response_id, try_cast(body as json) -> '$.properties[*]' as listed
    from api_responses where endpoint = 'property_search'
),
entries as (select response_id, generate_subscripts(listed, 1)::int as entry_no, unnest(listed) as entry from listings)
select
    response_id,
    entry_no,
    if(json_type(entry, 'id') like '%BIGINT', try_cast(entry -> 'id' as bigint), null) as property_id,
    if(json_type(entry, 'address') = 'VARCHAR', entry ->> 'address', null) as address,
    if(json_type(entry, 'price') like '%BIGINT', try_cast(entry -> 'price' as bigint), null) as price,
    if(json_type(entry, 'beds') like '%BIGINT', try_cast(entry -> 'beds' as int), null) as beds,
    try_cast((entry -> 'latitude')::varchar as double) as latitude,
    try_cast((entry -> 'longitude')::varchar as double) as longitude,
    if(json_type(entry, 'broker') = 'VARCHAR', entry ->> 'broker', null) as broker
from entries
