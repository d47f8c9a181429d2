-- The trips after the last change of each id in log order.
with messages as (select distinct lsn, try_cast(payload as json) -> '$.change[*]' as entries from change_feed),
entries as (select lsn, unnest(entries) as entry, generate_subscripts(entries, 1) as change_no from messages),
changes as (
    select
        lsn,
        change_no,
        entry ->> 'kind' as kind,
        if(kind = 'delete', entry ->> '$.oldkeys.keynames[*]', entry ->> '$.columnnames[*]') as names,
        if(kind = 'delete', entry ->> '$.oldkeys.keyvalues[*]', entry ->> '$.columnvalues[*]') as cells
    from entries where (entry ->> 'table') = 'trips' and kind in ('insert', 'update', 'delete')
),
typed as (
    select *, [if(regexp_full_match(cell, '\s*[+-]?\d+\s*'), try_cast(cell as bigint), null) for cell in cells] as whole
    from changes
),
newest as (
    select *, whole[list_position(names, 'id')] as id
    from typed
    where id is not null
    qualify row_number() over (partition by id order by lsn desc, change_no desc) = 1
)
select * from trips where id not in (select id from newest)
union all
select
    id,
    whole[list_position(names, 'rider_id')],
    whole[list_position(names, 'vehicle_id')],
    cells[list_position(names, 'city')],
    cells[list_position(names, 'status')],
    try_cast(whole[list_position(names, 'distance_m')] as int),
    try_cast(whole[list_position(names, 'duration_s')] as int),
    try_cast(cells[list_position(names, 'fare')] as decimal(10, 2)),
    cells[list_position(names, 'contact_phone')],
    cells[list_position(names, 'note')],
    try_cast(cells[list_position(names, 'created_at')] as timestamp),
    try_cast(cells[list_position(names, 'updated_at')] as timestamp)
from newest where kind <> 'delete'
