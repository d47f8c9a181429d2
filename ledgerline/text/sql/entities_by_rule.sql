-- The distinct runs of capitalised words in each forum thread.
with listings as (
    select response_id, try_cast(body as json) -> '$.data.children[*]' as listed
    from api_responses where endpoint = 'forum'
),
threads as (
    select response_id, generate_subscripts(listed, 1)::int as child_no, unnest(listed) -> 'data' as thread
    from listings
)
select
    response_id,
    child_no,
    if(json_type(thread, 'name') = 'VARCHAR', thread ->> 'name', null) as thread_id,
    list_sort(list_distinct(regexp_extract_all(coalesce(thread ->> 'selftext', ''), '[A-Z][a-z]+( [A-Z][a-z]+)+')))
        as entities
from threads
