-- The ready runs as they are once claimed, in each region's order of priority.
with ready as (
    select *, nullif(regexp_extract(priority_value, '^ *([0-9]{1,9}) *$', 1), '')::int as priority
    from job_runs
    where status = 'NEW' and hold_flag = '0' and ignore_flag = '0'
        and job_id in (select job_id from job_defs where hold_flag = '0')
)
select
    job_instance_id,
    job_id,
    region_code,
    priority,
    row_number() over (partition by region_code order by priority nulls last, job_instance_id) as queue_position,
    'RUN' as status,
    coalesce(try_num, 0) + 1 as try_num,
    'worker_0' as worker_name
from ready
