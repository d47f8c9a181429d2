-- The places of each sale's ones, where every level but the first of its column has a place of its own.
with cells as (
    select
        scrape_seq,
        unnest(range(5)) as feature_no,
        unnest([athlete, card_set, serial_no, buyer_name, seller_name]) as level
    from card_trades
),
later_levels as (
    from (select distinct feature_no, level from cells where level is not null)
    qualify row_number() over (partition by feature_no order by level) > 1
),
places as (select *, row_number() over (order by feature_no, level) - 1 as place from later_levels)
select
    scrape_seq,
    (select count(*) from places) as indicators,
    coalesce(list(place order by place) filter (place is not null), []) as ones
from cells left join places using (feature_no, level)
group by scrape_seq
