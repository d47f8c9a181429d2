-- Pearson's correlation of every two numeric columns, over the records that have both.
with numbers as (
    select record_id, columns(* exclude (record_id, clinic, sex, chest_pain))::double from patient_records
),
cells as (
    select record_id, name, if(isfinite(amount), amount, null) as amount
    from numbers unpivot include nulls (amount for name in (columns(* exclude (record_id))))
)
select
    a.name as column_a,
    b.name as column_b,
    count(a.amount + b.amount) as pair_rows,
    nullif(corr(a.amount, b.amount), 'nan'::double) as correlation
from cells as a join cells as b using (record_id)
group by all
