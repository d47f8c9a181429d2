-- Per region, its open runs and the age of the oldest.
select
    region_code,
    count(job_instance_id) as open_runs,
    min(try_strptime(regexp_extract(start_time, '^([\d-]{10} [\d:]{8})(\.\d+)?$', 1), '%Y-%m-%d %H:%M:%S'))
        as oldest_start,
    date_diff('second', oldest_start, timestamp '2024-07-01') as open_for_s
from (values ('na'), ('sa'), ('eu')) as regions (region_code)
left join (from job_runs where status in ('NEW', 'RUN')) using (region_code)
group by region_code
