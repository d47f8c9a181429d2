-- Direction and closeness of the forecast that repeats the previous close.
with bars as (
    from stock_bars qualify row_number() over (partition by symbol, bar_date order by loaded_at desc) = 1
),
scored as (
    select
        symbol,
        lag(close_price) over in_time as predicted,
        (close_price - predicted) * (predicted - lag(close_price, 2) over in_time) as steps,
        predicted / close_price as ratio
    from bars
    where isfinite(close_price) and close_price > 0
    window in_time as (partition by symbol order by bar_date)
    qualify predicted is not null
),
counted as (
    select
        symbol,
        count(*) as points,
        count(*) filter (steps > 0) as same_way,
        count(*) filter (steps <= 0) as other_way,
        count(*) filter (ratio > 0.95 and ratio < 1.05) as near,
        count(*) filter (ratio > 1.05) as above,
        count(*) filter (ratio < 0.95) as below
    from scored group by symbol
)
select
    symbol,
    points,
    2 * same_way / nullif(2 * same_way + other_way, 0) as direction_f1,
    2 * near / (2 * near + points - near) as ratio_f1,
    above / points as share_above,
    below / points as share_below
from counted
