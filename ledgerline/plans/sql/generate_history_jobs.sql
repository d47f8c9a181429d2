-- One history load per id range that holds trips.
with ranged as (
    select
        id,
        min(id) over () + (id - min(id) over ()) // 200000 * 200000 as range_lo,
        least(range_lo + 199999, max(id) over ()) as range_hi
    from trips
)
select
    format('backfill_trips_{}_{}', range_lo, range_hi) as job_name,
    range_lo,
    range_hi,
    min(id) as first_key,
    max(id) as last_key,
    count(*) as row_count,
    'source_object:trips;target_object:trips;key_col:id;etl_mode:hist;blacklist_cols:contact_phone' as job_argument,
    json_object('lowwatermark', range_lo::varchar, 'highwatermark', range_hi::varchar)::varchar as system_parameter
from ranged
group by range_lo, range_hi
