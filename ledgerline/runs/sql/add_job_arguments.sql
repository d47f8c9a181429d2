-- Each job's arguments with the defaults that it lacked.
with split as (
    select job_id, job_argument as old, [entry for entry in string_split(old, ';') if contains(entry, ':')] as entries
    from job_defs
),
lacking as (
    select *, [
        setting for setting in ['optimize_level:0', 'exact_match:1']
        if not list_contains(
            [split_part(entry, ':', 1) for entry in coalesce(entries, [])], split_part(setting, ':', 1)
        )
    ] as added
    from split
)
select
    job_id,
    array_to_string(list_concat(if(old <> '', [old], []), added), ';') as job_argument,
    [split_part(setting, ':', 1) for setting in added] as added_keys,
    [entry[10:] for entry in entries if starts_with(entry, 'etl_mode:')][-1] as etl_mode,
    [entry[17:] for entry in entries if starts_with(entry, 'query_condition:')][-1] as query_condition
from lacking
