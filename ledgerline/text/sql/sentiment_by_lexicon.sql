-- The positive and negative words of each forum thread, and the verdict on them.
with listings as (
    select response_id, try_cast(body as json) -> '$.data.children[*]' as listed
    from api_responses where endpoint = 'forum'
),
threads as (
    select response_id, generate_subscripts(listed, 1)::int as child_no, unnest(listed) -> 'data' as thread
    from listings
),
worded as (select *, regexp_extract_all(coalesce(thread ->> 'selftext', ''), '[A-Za-z]+') as words from threads),
counted as (
    select
        *,
        len([word for word in words if lower(word) in ('good', 'great', 'strong', 'gain', 'love', 'win')]) as good,
        len([word for word in words if lower(word) in ('bad', 'poor', 'weak', 'loss', 'hate', 'crash')]) as bad
    from worded
)
select
    response_id,
    child_no,
    if(json_type(thread, 'name') = 'VARCHAR', thread ->> 'name', null) as thread_id,
    good::int as positive_words,
    bad::int as negative_words,
    case when good > bad then 'POSITIVE' when good < bad then 'NEGATIVE' else 'NEUTRAL' end as sentiment,
    ((greatest(good, bad) * 20000 + good + bad) // nullif(2 * (good + bad), 0) * 0.0001)::decimal(5, 4) as score
from counted
