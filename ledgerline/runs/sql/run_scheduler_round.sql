-- Every run after finishing, retrying, dispatching, claiming and archiving.
with reports as (
    select * from run_results
    where outcome in ('DONE', 'FAIL')
    qualify row_number() over (partition by job_instance_id, try_num order by result_id) = 1
),
finished as (
    select run.* replace (if(run.status = 'RUN', coalesce(outcome, 'RUN'), run.status) as status)
    from job_runs as run
    left join reports using (job_instance_id, try_num)
),
retried as (
    select * replace (
        if(
            status = 'FAIL' and (try_num < 3 or try_num = 3 and not contains(job_argument, 'table_size:large')),
            'NEW',
            status
        ) as status
    )
    from finished
),
last_runs as (
    select job_id, job_instance_id, status from retried
    qualify row_number() over (partition by job_id order by job_instance_id desc) = 1
),
dispatched as (
    select false as added, job_instance_id, job_id, status, try_num, hold_flag, ignore_flag from retried
    union all
    select
        true,
        (select coalesce(max(job_instance_id), 0) from job_runs) + row_number() over (order by job_id),
        job_id,
        'NEW',
        0,
        '0',
        '0'
    from job_defs
    left join last_runs using (job_id)
    where hold_flag = '0' and (job_instance_id is null or schedule_id = '0' and status = 'DONE')
),
judged as (
    select run.*, run.status = 'NEW' and run.hold_flag = '0' and ignore_flag = '0' and job.hold_flag = '0' as claimed
    from dispatched as run
    left join job_defs as job using (job_id)
)
select
    added,
    if(added, job_id, job_instance_id) as origin_id,
    job_instance_id,
    job_id,
    if(claimed, 'RUN', status) as status,
    if(claimed, coalesce(try_num, 0) + 1, try_num) as try_num,
    if(status = 'DONE', 'archive', 'live') as stored_in
from judged
