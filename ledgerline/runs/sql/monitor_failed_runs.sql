-- The failed runs of the three regions.
select job_instance_id, 'Failed ' || upper(region_code) || ' jobs: ' || job_name as job_label, try_num, start_time
from job_runs
where status = 'FAIL' and region_code in ('na', 'sa', 'eu')
