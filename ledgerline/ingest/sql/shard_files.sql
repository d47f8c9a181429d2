-- Each file's place in the listing, and its client.
select file_path, row_number() over (order by file_path) - 1 as list_index, (list_index % 8)::int as client_no
from landing_files
