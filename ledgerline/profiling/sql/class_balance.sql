-- The records per outcome, and their share.
select death_event, count(*) as row_count, count(*) / sum(count(*)) over () as share
from patient_records
group by death_event
