-- Each scraped sale as typed, and why it is rejected if it is.
with typed as (
    select
        scrape_seq,
        nullif(trim(athlete, ' '), '') as athlete,
        nullif(regexp_extract(replace(trim(price, ' '), ',', ''), '^\$ ?(\d{1,10}(\.\d{1,2})?)$', 1), '')
            ::decimal(12, 2) as amount,
        try_strptime(regexp_extract(date_time, '^\d\d/\d\d/\d{4} at \d\d:\d\d:\d\d [AP]M$'), '%m/%d/%Y at %I:%M:%S %p')
            as sold_at
    from card_trades
),
judged as (
    select *, case
        when athlete is null then 'no_athlete'
        when amount is null then 'bad_price'
        when sold_at is null then 'bad_time'
    end as reject_reason
    from typed
)
select * exclude (reject_reason), if(reject_reason is null, 'loaded', 'rejected') as outcome, reject_reason from judged
