-- The duration of each job's latest successful run.
select
    region_code,
    job_id,
    job_instance_id,
    job_name,
    priority_value,
    try_strptime(regexp_extract(start_time, '^([\d-]{10} [\d:]{8})(\.\d+)?$', 1), '%Y-%m-%d %H:%M:%S') as started_at,
    try_strptime(regexp_extract(end_time, '^([\d-]{10} [\d:]{8})(\.\d+)?$', 1), '%Y-%m-%d %H:%M:%S') as ended_at,
    date_diff('second', started_at, ended_at) as duration_s
from job_runs
where status = 'DONE' and job_id is not null
qualify row_number() over (partition by region_code, job_id order by job_instance_id desc) = 1
