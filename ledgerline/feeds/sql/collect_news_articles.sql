-- The last version of each article.
with pulls as (
    select fetched_at, response_id, try_cast(body as json) -> '$.articles[*]' as listed
    from api_responses where endpoint = 'news'
),
entries as (
    select fetched_at, response_id, generate_subscripts(listed, 1) as entry_no, unnest(listed) as entry from pulls
)
select
    coalesce(entry ->> 'id', sha256(entry ->> 'title')) as article_id,
    coalesce(entry ->> 'title', 'na') as title,
    timestamp '1970-01-01' + to_seconds(try_cast((entry -> 'published')::varchar as double)) as published_at,
    list_sort(list_distinct(entry ->> '$.tags[*].term')) as tags,
    [name for name in (entry ->> '$.authors[*].name') if name is not null] as authors,
    coalesce(regexp_extract_all(entry ->> 'summary', '(?s)<p>(.*)</p>', 1)[1], entry ->> 'summary', 'na') as summary,
    coalesce(entry ->> 'link', 'na') as link
from entries
where article_id is not null
qualify row_number() over (partition by article_id order by fetched_at desc, response_id desc, entry_no desc) = 1
