-- The scraped sales with unknown values named, in lower case and without nulls.
select
    scrape_seq,
    coalesce(
        lower(if(columns(* exclude (scrape_seq)) = 'N/A', 'unknown', columns(* exclude (scrape_seq)))), 'NONE1'
    ) as "\0"
from card_trades
