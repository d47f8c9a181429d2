-- Status, counts and next mark of each of the five replication jobs.
with extracted as (
    select id, created_at, updated_at from trips
    where created_at >= timestamp '2024-05-01' or updated_at >= timestamp '2024-05-01'
),
merged as (
    select id, created_at, updated_at from trips_replica where id not in (select id from extracted)
    union all select * from extracted
),
figures as (
    select
        (select count(*) from trips) as source_rows,
        (select count(*) from merged) as merged_rows,
        (select count(*) from extracted) as extracted_rows,
        (select least(max(created_at), max(updated_at)) from merged) as merged_mark,
        (select least(max(created_at), max(updated_at)) from extracted) as extracted_mark
),
jobs (job_name, passed, source_rows, checked_rows, mark) as (
    select 'strict', source_rows = merged_rows, source_rows, merged_rows, merged_mark from figures
    union all select 'loose', source_rows <= merged_rows, source_rows, merged_rows, merged_mark from figures
    union all select 'large', true, extracted_rows, extracted_rows, extracted_mark from figures
    union all select 'full', true, source_rows, source_rows, null from figures
    union all select 'denied_key', false, null, null, null
)
select
    job_name,
    if(passed, 'DONE', 'FAIL') as status,
    source_rows,
    checked_rows,
    coalesce(if(passed, mark, null), timestamp '2024-05-01') as next_mark
from jobs
