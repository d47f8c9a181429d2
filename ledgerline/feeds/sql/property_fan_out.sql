-- The history events of each property's latest document, with the address asked for.
with latest as (
    select try_cast(body as json) -> 'payload' as payload, request as address
    from api_responses
    where endpoint = 'property' and json_type(payload, '$.propertyId') in ('BIGINT', 'UBIGINT')
    qualify row_number() over (partition by payload ->> 'propertyId' order by fetched_at desc, response_id desc) = 1
),
houses as (
    select
        (payload ->> 'propertyId')::bigint as property_id,
        address,
        payload -> '$.propertyHistoryInfo.events[*]' as listed
    from latest
),
entries as (select property_id, generate_subscripts(listed, 1) as event_no, unnest(listed) as entry from houses),
history as (
    select
        property_id,
        event_no,
        coalesce(entry ->> 'price', 'NA') as price,
        coalesce(entry ->> 'eventDescription', 'NA') as event_description,
        coalesce(entry ->> 'mlsDescription', 'NA') as mls_description,
        coalesce(entry ->> 'eventDate', 'NA') as event_date,
        coalesce(entry ->> 'eventDateString', 'NA') as event_date_string
    from entries
)
select * exclude (listed) replace (coalesce(event_no, 0)::int as event_no)
from houses left join history using (property_id)
