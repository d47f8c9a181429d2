-- The columns that only the source or only the warehouse lists in that position of that table.
with source as (select tbl_name, col_name, ordinal_position from column_catalog where system_name = 'source'),
warehouse as (select tbl_name, col_name, ordinal_position from column_catalog where system_name = 'warehouse')
select 'source_only' as side, *, tbl_name not in (select tbl_name from warehouse) as tbl_name_missing
from (from source except from warehouse)
union all
select 'target_only', *, tbl_name not in (select tbl_name from source)
from (from warehouse except from source)
