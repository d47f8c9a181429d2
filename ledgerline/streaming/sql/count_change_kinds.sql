-- Changes and messages per source table and kind of change.
with messages as (select distinct lsn, payload from change_feed),
entries as (select lsn, unnest(try_cast(payload as json) -> '$.change[*]') as entry from messages)
select
    entry ->> 'table' as table_name,
    entry ->> 'kind' as kind,
    count(*) as changes,
    count(distinct lsn) as messages,
    max(lsn) as last_lsn
from entries
where table_name is not null and kind in ('insert', 'update', 'delete')
group by all
