-- Each job's parameters and mark, taken from its latest successful run if it has one.
with done as (
    select job_id, job_instance_id, system_parameter from job_runs where status = 'DONE'
    qualify row_number() over (partition by job_id order by job_instance_id desc) = 1
),
carried as (
    select
        job_id,
        job_instance_id as from_instance_id,
        if(job_instance_id is null, job_defs.system_parameter, done.system_parameter) as system_parameter
    from job_defs left join done using (job_id)
),
marked as (select *, try_cast(system_parameter as json) -> '$.highwatermark' as mark from carried)
select * exclude (mark), case
    when (mark ->> '$') = 'not available' then '0001-01-01 00:00:00'
    when json_type(mark) = 'VARCHAR' then nullif(mark ->> '$', '')
end as high_water_mark
from marked
