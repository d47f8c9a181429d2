-- The address and public-record facts of each property's latest document, the record winning.
with latest as (
    select try_cast(body as json) -> 'payload' as payload
    from api_responses
    where endpoint = 'property' and json_type(payload, '$.propertyId') in ('BIGINT', 'UBIGINT')
    qualify row_number() over (partition by payload ->> 'propertyId' order by fetched_at desc, response_id desc) = 1
),
merged as (
    select (payload ->> 'propertyId')::bigint as property_id, [
        if(
            json_exists(payload, '$.publicRecordsInfo.basicInfo.' || name),
            json_extract(payload, '$.publicRecordsInfo.basicInfo.' || name),
            json_extract(payload, '$.publicRecordsInfo.addressInfo.' || name)
        )
        for name in ['street', 'city', 'state', 'zip', 'origin', 'beds', 'baths', 'yearBuilt', 'totalSqFt']
    ] as facts
    from latest
),
typed as (
    select
        property_id,
        [if(json_type(fact) = 'VARCHAR', json_extract_string(fact, '$'), null) for fact in facts] as texts,
        [if(json_type(fact) like '%BIGINT', try_cast(fact as int), null) for fact in facts] as integers,
        [if(json_type(fact) in ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(fact as double), null) for fact in facts]
            as numbers
    from merged
)
select
    property_id, texts[1] as street, texts[2] as city, texts[3] as state, texts[4] as zip, texts[5] as origin,
    integers[6] as beds, numbers[7] as baths, integers[8] as year_built, integers[9] as total_sq_ft
from typed
