-- Every running run after its worker's first report, with its job's parameters.
with reports as (
    select * from run_results
    where outcome in ('DONE', 'FAIL')
    qualify row_number() over (partition by job_instance_id, try_num order by result_id) = 1
),
finished as (
    select
        run.job_instance_id,
        run.job_id,
        report.result_id,
        coalesce(report.outcome, run.status) as status,
        if(report.outcome = 'DONE', report.reported_at, run.end_time) as end_time,
        coalesce(report.reported_at, run.time_updated) as time_updated,
        if(report.outcome = 'DONE', coalesce(row_count, 0)::varchar, run.affected_row_count) as affected_row_count,
        if(report.outcome = 'DONE', report.system_parameter, null) as handed_back,
        coalesce(handed_back, run.system_parameter) as system_parameter
    from job_runs as run
    left join reports as report using (job_instance_id, try_num)
    where run.status = 'RUN'
),
marks as (
    select job_id, max_by(handed_back, result_id) as mark from finished where handed_back is not null group by job_id
)
select finished.* exclude (handed_back), coalesce(mark, job_defs.system_parameter) as job_parameter
from finished
left join (job_defs left join marks using (job_id)) on finished.job_id = job_defs.job_id
