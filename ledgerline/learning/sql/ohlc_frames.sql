-- The scaled frame of six bars that starts at each bar.
with bars as (
    from stock_bars qualify row_number() over (partition by symbol, bar_date order by loaded_at desc) = 1
)
select
    symbol,
    bar_date,
    list(open_price / 5000) over ahead as opens,
    list(high_price / 5000) over ahead as highs,
    list(low_price / 5000) over ahead as lows,
    list(close_price / 5000) over ahead as closes,
    list(volume / 2147483647) over ahead as volumes
from bars
where isfinite(columns('_price$')) and columns('_price$') > 0 and volume >= 0
window ahead as (partition by symbol order by bar_date rows between current row and 5 following)
qualify len(closes) = 6
