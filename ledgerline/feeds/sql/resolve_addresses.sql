-- Each line of the address lists with its first rewrite that was looked up.
with lists as (
    select file_path, string_split(file_text, chr(10)) as lines
    from landing_files where starts_with(file_path, 'addresses/')
),
lines as (
    select file_path, generate_subscripts(lines, 1)::int as line_no, trim(unnest(lines), e' \t\r') as address from lists
),
rewrites (address, method_no, request) as (
    select address, 1, split_part(address, ',', 1) || ', ' || string_split(address, ' ')[-1]
    from lines where contains(address, ',')
    union select address, 2, address[:-7] from lines where regexp_matches(address, ' \d{5}$')
    union select address, 3, replace(address, 'Unit ', '#') from lines
),
matches as (
    select address, method_no, request as matched_request, response_id
    from rewrites join api_responses using (request)
    where endpoint = 'property'
    qualify row_number() over (partition by address order by method_no, response_id desc) = 1
)
select * from lines left join matches using (address) where address <> ''
