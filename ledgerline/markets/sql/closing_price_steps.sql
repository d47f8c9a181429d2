-- The move of each symbol's close from one quoted day to the next.
with bars as (
    from stock_bars qualify row_number() over (partition by symbol, bar_date order by loaded_at desc) = 1
)
select
    symbol,
    bar_date,
    close_price as "close",
    lag(close_price) over (partition by symbol order by bar_date) as previous_close,
    close_price - previous_close as step
from bars
where isfinite(close_price) and close_price > 0
qualify previous_close is not null
