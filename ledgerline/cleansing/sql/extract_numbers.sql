-- The parts of each serial number.
select
    scrape_seq,
    regexp_replace(serial_no, '\D', '', 'g') as digits,
    regexp_replace(serial_no, '[^\d+\-*/]', '', 'g') as digits_and_signs,
    case when length(regexp_extract(serial_no, '\d+')) between 1 and 18
        then regexp_extract(serial_no, '\d+')::bigint
    end as first_number,
    if(digits = '', null, regexp_extract(serial_no, '(?s)\d+(.*)', 1)) as remainder,
    regexp_extract_all(serial_no, '\d+|\D+') as pieces
from card_trades
