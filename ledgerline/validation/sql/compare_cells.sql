-- The cells in which the replica differs from the trips.
with shown as (
    select
        side,
        id,
        columns('^(rider_id|vehicle_id|city|status|distance_m|duration_s|fare|note)$')::varchar,
        strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') as created_at,
        strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') as updated_at
    from (select 'source' as side, * from trips union all by name select 'target' as side, * from trips_replica)
),
cells as (from shown unpivot include nulls (cell for column_name in (columns(* exclude (side, id)))))
select distinct id, column_name, source.cell as source_value, target.cell as target_value
from cells as source join cells as target using (id, column_name)
where source.side = 'source' and target.side = 'target' and source.cell is distinct from target.cell
