-- One row per change of each distinct message.
with messages as (
    select distinct lsn, committed_at, try_cast(payload as json) -> '$.change[*]' as entries from change_feed
),
entries as (
    select lsn, generate_subscripts(entries, 1)::int as change_no, committed_at, unnest(entries) as entry from messages
),
lists as (
    select
        *,
        try_cast(entry -> 'columnnames' as varchar[]) as column_names,
        try_cast(entry -> 'columnvalues' as varchar[]) as column_values,
        try_cast(entry -> '$.oldkeys.keynames' as varchar[]) as old_key_names,
        try_cast(entry -> '$.oldkeys.keyvalues' as varchar[]) as old_key_values
    from entries
)
select
    lsn,
    change_no,
    committed_at,
    entry ->> 'kind' as kind,
    entry ->> 'schema' as schema_name,
    entry ->> 'table' as table_name,
    if(
        kind = 'delete',
        old_key_values[list_position(old_key_names, 'id')],
        column_values[list_position(column_names, 'id')]
    ) as row_id,
    column_names,
    column_values,
    old_key_values
from lists
