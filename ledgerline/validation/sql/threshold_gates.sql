-- Each standing check's measure against its threshold.
with checks (check_name, observed, comparison, threshold) as (
    select 'enough_trips', count(*), 'greater', 10000::bigint from trips
    union all select 'ids_filled', count(*) - count(id), 'equal', 0 from trips
    union all select 'all_dated', count(*) - count(created_at), 'equal', 0 from trips
    union all select 'longest_trip', max(duration_s), 'less', 86400 from trips
    union all select 'replica_keys', count(*), 'equal', 0
        from (select id from trips_replica group by id having count(*) > 1)
    union all select 'few_failures', count(*), 'less', 100 from job_runs where status = 'FAIL'
)
select *, coalesce(case comparison
    when 'greater' then observed > threshold
    when 'less' then observed < threshold
    else observed = threshold
end, false) as passed
from checks
