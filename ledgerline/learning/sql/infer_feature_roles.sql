-- The number of values of each column, missing being one, and what follows from it.
with texts as (select columns(* exclude (record_id))::varchar from patient_records),
cells as (
    select distinct
        column_name,
        column_name in ('clinic', 'sex', 'chest_pain') as is_text,
        case when is_text then cell when cell = '-0.0' then '0.0' when cell not like '%nan' then cell end as known
    from texts unpivot include nulls (cell for column_name in (columns(*)))
)
select
    column_name,
    count(*) as distinct_values,
    is_text or distinct_values < 7 as is_categorical,
    if(distinct_values < 7, 'F1', 'MSE') as metric,
    if(distinct_values <= 20, 'classification', 'regression') as forest_task
from cells
group by column_name, is_text
