-- The features with each missing number replaced by its column's mean.
with features as (select * exclude (death_event, care_cost) from patient_records),
present as (
    select record_id, clinic, sex, chest_pain, if(
        isfinite(columns(* exclude (record_id, clinic, sex, chest_pain))::double),
        columns(* exclude (record_id, clinic, sex, chest_pain))::double,
        null
    ) as "\0"
    from features
)
select
    record_id,
    clinic,
    sex,
    chest_pain,
    coalesce(
        columns(* exclude (record_id, clinic, sex, chest_pain)),
        avg(columns(* exclude (record_id, clinic, sex, chest_pain))) over ()
    ) as "\0",
    record_id in (select record_id from present where columns(*) is not null) as is_complete
from present
