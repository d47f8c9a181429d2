-- City and state of each line of the address lists.
with lists as (
    select file_path, string_split(file_text, chr(10)) as lines
    from landing_files where starts_with(file_path, 'addresses/')
),
lines as (
    select file_path, generate_subscripts(lines, 1)::int as line_no, trim(unnest(lines), e' \t\r') as address from lists
),
parted as (
    select
        *,
        string_split(address, ',') as parts,
        [word for word in string_split(parts[2], ' ') if regexp_full_match(word, '\pL+')] as words
    from lines where address <> ''
)
select
    file_path,
    line_no,
    address,
    nullif(case len(parts)
        when 2 then array_to_string(array_pop_back(words), ' ')
        when 3 then trim(parts[2], ' ')
    end, '') as city,
    nullif(case len(parts) when 2 then words[-1] when 3 then regexp_extract(parts[3], '[^ ]+') end, '') as state
from parted
