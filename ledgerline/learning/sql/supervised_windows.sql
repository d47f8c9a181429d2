-- Each close with the sixty before it, the newest fifth of a series being for testing.
with bars as (
    from stock_bars qualify row_number() over (partition by symbol, bar_date order by loaded_at desc) = 1
)
select
    symbol,
    bar_date,
    list(close_price) over (in_time rows between 60 preceding and 1 preceding) as inputs,
    close_price as target,
    if(row_number() over in_time > count(*) over whole - ceil(count(*) over whole / 5), 'test', 'train') as split
from bars
where isfinite(close_price) and close_price > 0
window whole as (partition by symbol), in_time as (partition by symbol order by bar_date)
qualify len(inputs) = 60
