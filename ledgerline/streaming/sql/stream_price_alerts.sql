-- Each ticker's two newest prices, and whether the newer is a jump.
with prices as (
    select key as ticker, fetched_at, arg_max(value::double, response_id) as price
    from api_responses, json_each(try_cast(body as json))
    where endpoint = 'coin_price' and json_type(try_cast(body as json)) = 'OBJECT'
        and type in ('DOUBLE', 'BIGINT', 'UBIGINT')
    group by all
)
select
    ticker,
    price,
    fetched_at as priced_at,
    lead(price) over newest_first as previous_price,
    lead(fetched_at) over newest_first as previous_at,
    coalesce(price <> 0 and price > 1.25::double * previous_price, false) as alert
from prices
window newest_first as (partition by ticker order by fetched_at desc)
qualify row_number() over newest_first = 1
