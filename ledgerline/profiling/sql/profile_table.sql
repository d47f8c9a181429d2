-- Nulls, distinct values and extremes of each column of the trips.
with measured as (
    select {
        'row_count': count(*),
        'null_count': count(*) - count(columns(*)),
        'distinct_count': count(distinct columns(*)),
        'low': min(columns(*))::varchar,
        'high': max(columns(*))::varchar
    } as "\0"
    from trips
),
described as (
    select column_name, (row_number() over ())::int as column_no, case column_type
        when 'VARCHAR' then 'string'
        when 'INTEGER' then 'int'
        when 'TIMESTAMP' then 'timestamp_ntz'
        else lower(column_type)
    end as data_type
    from (describe trips)
)
select
    column_name,
    column_no,
    data_type,
    found.row_count,
    found.null_count,
    found.distinct_count,
    case when data_type <> 'timestamp_ntz' then found.low
        else strftime(try_cast(found.low as timestamp), '%Y-%m-%d %H:%M:%S.%f')
    end as min_value,
    case when data_type <> 'timestamp_ntz' then found.high
        else strftime(try_cast(found.high as timestamp), '%Y-%m-%d %H:%M:%S.%f')
    end as max_value
from (unpivot measured on columns(*) into name column_name value found) join described using (column_name)
