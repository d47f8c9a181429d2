-- What the files of each id range must hold.
with ranged as (
    select
        fare,
        note,
        min(id) over () + (id - min(id) over ()) // 200000 * 200000 as range_lo,
        least(range_lo + 199999, max(id) over ()) as range_hi
    from trips
)
select
    range_lo,
    range_hi,
    count(*) as table_rows,
    count(*) as file_rows,
    coalesce(sum(fare), 0)::decimal(20, 2) as file_fare,
    coalesce(sum(length(note)), 0)::bigint as file_note_chars,
    'match' as verdict
from ranged
group by range_lo, range_hi
