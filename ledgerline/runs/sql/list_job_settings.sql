-- The last value of each key in each job's arguments.
with split as (select job_id, job_name, string_split(job_argument, ';') as entries from job_defs),
entries as (select job_id, job_name, unnest(entries) as entry, generate_subscripts(entries, 1) as entry_no from split)
select job_id, job_name, split_part(entry, ':', 1) as setting, entry[length(setting) + 2:] as setting_value
from entries
where contains(entry, ':')
qualify row_number() over (partition by job_id, setting order by entry_no desc) = 1
