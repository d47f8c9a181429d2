-- The declared keys that occur more than once.
with keys (table_name, key_value) as (
    select 'trips', id::varchar from trips
    union all select 'trips_replica', id::varchar from trips_replica
    union all select 'job_runs', job_instance_id::varchar from job_runs
    union all select 'change_feed', lsn::varchar from change_feed
    union all select 'stock_bars', symbol || '|' || bar_date from stock_bars
)
select table_name, key_value, count(*) as row_count from keys group by all having count(*) > 1
