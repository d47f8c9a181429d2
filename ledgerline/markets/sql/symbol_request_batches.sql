-- The symbols in order, twenty to a request.
with numbered as (
    select symbol, (row_number() over (order by symbol) - 1) // 20 + 1 as batch_no
    from (select distinct symbol from stock_bars)
)
select
    batch_no,
    count(*)::int as symbol_count,
    list(symbol order by symbol) as symbols,
    string_agg(symbol, ' ' order by symbol) as request
from numbered
group by batch_no
