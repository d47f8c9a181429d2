-- Each price beside the ticker's price in the snapshot before.
with prices as (
    select fetched_at as snapshot_at, key as ticker, arg_max(value::double, response_id) as price
    from api_responses, json_each(try_cast(body as json))
    where endpoint = 'coin_price' and json_type(try_cast(body as json)) = 'OBJECT'
        and type in ('DOUBLE', 'BIGINT', 'UBIGINT')
    group by all
),
numbered as (select *, dense_rank() over (order by snapshot_at) as snapshot_no from prices)
select
    newer.snapshot_at,
    newer.ticker,
    newer.price,
    older.price as previous_price,
    coalesce(newer.price <> 0 and newer.price > 1.25::double * older.price, false) as alert
from numbered as newer
left join numbered as older on older.ticker = newer.ticker and older.snapshot_no = newer.snapshot_no - 1
