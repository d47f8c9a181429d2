-- The errors of the forecast that repeats the previous close.
with bars as (
    from stock_bars qualify row_number() over (partition by symbol, bar_date order by loaded_at desc) = 1
),
scored as (
    select symbol, close_price as actual, lag(close_price) over (partition by symbol order by bar_date) as predicted
    from bars
    where isfinite(close_price) and close_price > 0
    qualify predicted is not null
)
select
    symbol,
    count(*) as points,
    avg((predicted - actual) ** 2) as mse,
    avg(abs(predicted - actual)) as mae,
    avg((ln(1 + predicted) - ln(1 + actual)) ** 2) as msle,
    if(count(distinct actual) > 1, 1 - sum((predicted - actual) ** 2) / regr_sxx(actual, actual), null) as r2,
    if(count(distinct actual) > 1 and count(distinct predicted) > 1, corr(predicted, actual), null) as correlation
from scored
group by symbol
