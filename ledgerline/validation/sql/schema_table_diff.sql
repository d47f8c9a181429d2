-- The tables that only one of the two systems has.
select tbl_name, min(system_name) as only_in, count(*) as column_count
from column_catalog
where system_name in ('source', 'warehouse') and tbl_name <> '_sdc_rejected'
group by tbl_name
having count(distinct system_name) = 1
