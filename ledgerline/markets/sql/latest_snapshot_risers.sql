-- The tickers that rose between the two newest snapshots.
with prices as (
    select fetched_at as snapshot_at, key as ticker, arg_max(value::double, response_id) as price
    from api_responses, json_each(try_cast(body as json))
    where endpoint = 'coin_price' and json_type(try_cast(body as json)) = 'OBJECT'
        and type in ('DOUBLE', 'BIGINT', 'UBIGINT')
    group by all
),
aged as (select *, dense_rank() over (order by snapshot_at desc) as age from prices)
select ticker, newer.snapshot_at, newer.price, older.snapshot_at as previous_at, older.price as previous_price
from aged as newer join aged as older using (ticker)
where newer.age = 1 and older.age = 2 and newer.price > older.price
