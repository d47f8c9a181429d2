-- The new run of each job that never ran, or that recurs and is done.
with last_runs as (
    select job_id, job_instance_id as last_instance_id, status as last_status from job_runs
    qualify row_number() over (partition by job_id order by job_instance_id desc) = 1
)
select
    job_id,
    (select coalesce(max(job_instance_id), 0) from job_runs) + row_number() over (order by job_id) as job_instance_id,
    region_code,
    job_name,
    priority_value,
    job_argument,
    system_parameter,
    'NEW' as status,
    'NONE' as end_time,
    0 as try_num,
    if(last_instance_id is null, 'never_run', 'recurring') as reason,
    last_instance_id
from job_defs left join last_runs using (job_id)
where hold_flag = '0' and (last_instance_id is null or (schedule_id = '0' and last_status = 'DONE'))
