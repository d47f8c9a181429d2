-- Each contact number as plain digits.
with stripped as (select id, nullif(regexp_replace(contact_phone, '\D', '', 'g'), '') as digits from trips)
select
    id,
    if(length(digits) = 10, '1' || digits, digits) as phone,
    coalesce(length(phone) = 11 and starts_with(phone, '1'), false) as dialable
from stripped
