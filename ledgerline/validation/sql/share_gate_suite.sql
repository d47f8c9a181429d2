-- Per card set, the share of names and of prices that look right.
with tested (card_set, test_name, looks_right) as (
    select card_set, 'person_name', regexp_full_match(nullif(trim(athlete, ' '), ''), '[\pL''.-]+( [\pL''.-]+)+')
    from card_trades
    union all
    select card_set, 'dollar_price', regexp_matches(nullif(trim(price, ' '), ''), '^\$ ?[0-9]') from card_trades
),
results as (
    select
        card_set,
        test_name,
        count(looks_right) as tested_rows,
        count(*) filter (looks_right) as matching_rows,
        tested_rows > 0 and matching_rows * 10 >= tested_rows * 9 as passed
    from tested where card_set is not null group by card_set, test_name
)
select *, bool_and(passed) over (partition by card_set) as suite_passed from results
