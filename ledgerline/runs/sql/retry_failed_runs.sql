-- Each failed run after it was restarted, switched to a full load or given up.
with decided as (
    select *, case
        when try_num < 3 then 'retry'
        when try_num = 3 and not contains(job_argument, 'table_size:large') then 'retry_full'
        else 'give_up'
    end as action
    from job_runs where status = 'FAIL'
)
select
    job_instance_id,
    job_id,
    action,
    if(action = 'give_up', 'FAIL', 'NEW') as status,
    try_num,
    if(action = 'retry_full', replace(job_argument, 'etl_mode:incr', 'etl_mode:full'), job_argument) as job_argument,
    if(action = 'retry_full', '{"datafile_loc": ""}', system_parameter) as system_parameter
from decided
