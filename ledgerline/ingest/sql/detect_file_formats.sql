-- The real format of each file, and whether it has enough content.
select
    file_path,
    if(regexp_matches(file_path, '\.[^/]*$'), lower(regexp_extract(file_path, '\.([^./]*)$', 1)), null) as suffix,
    case
        when json_type(try_cast(replace(file_text, '][', ',') as json)) in ('ARRAY', 'OBJECT') then 'json'
        when list_bool_and([regexp_matches(line, '^\w+: ') for line in string_split(file_text, chr(10)) if line <> ''])
            then 'yaml'
        when regexp_matches(split_part(file_text, chr(10), 1), '[,;]') and file_text[1] not in ('[', '{') then 'csv'
    end as file_format,
    strlen(file_text) as size_bytes,
    length(regexp_replace(file_text, '[ \t\r\n]', '', 'g')) as content_chars,
    file_format is not null and content_chars * 10 >= size_bytes as accepted
from landing_files
