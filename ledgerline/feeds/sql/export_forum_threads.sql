-- The threads of all forum listings, without pipes in their texts.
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
    if(json_type(thread, 'name') = 'VARCHAR', replace(thread ->> 'name', '|', ''), null) as thread_id,
    try_cast(trunc(try_cast((thread -> 'created_utc')::varchar as double)) as bigint) as created_utc,
    if(json_type(thread, 'subreddit') = 'VARCHAR', replace(thread ->> 'subreddit', '|', ''), null) as subreddit,
    if(json_type(thread, 'title') = 'VARCHAR', replace(thread ->> 'title', '|', ''), null) as title,
    if(json_type(thread, 'selftext') = 'VARCHAR', replace(thread ->> 'selftext', '|', ''), null) as selftext,
    try_cast((thread -> 'upvote_ratio')::varchar as double) as upvote_ratio,
    if(json_type(thread, 'ups') like '%BIGINT', try_cast(thread -> 'ups' as bigint), null) as ups,
    if(json_type(thread, 'downs') like '%BIGINT', try_cast(thread -> 'downs' as bigint), null) as downs,
    if(json_type(thread, 'score') like '%BIGINT', try_cast(thread -> 'score' as bigint), null) as score
from threads
