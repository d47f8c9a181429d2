-- Twenty equal bins of distance, duration and fare, computed in whole hundredths.
with hundredths (column_name, amount) as (
    select 'distance_m', distance_m::bigint * 100 from trips
    union all select 'duration_s', duration_s::bigint * 100 from trips
    union all select 'fare', (fare * 100)::bigint from trips
),
spans as (
    select column_name, min(amount) as low, max(amount) as high
    from hundredths where amount is not null group by column_name
),
binned as (
    select column_name, if(low = high, 1, least(20, 1 + 20 * (amount - low) // (high - low))) as bin_no, amount
    from hundredths join spans using (column_name) where amount is not null
),
bins as (select *, unnest(range(1, 21))::int as bin_no from spans)
select
    column_name,
    bins.bin_no,
    (low + (bins.bin_no - 1) * (high - low) / 20) / 100 as bin_low,
    (low + bins.bin_no * (high - low) / 20) / 100 as bin_high,
    count(amount) as row_count
from bins left join binned using (column_name, bin_no)
group by all
