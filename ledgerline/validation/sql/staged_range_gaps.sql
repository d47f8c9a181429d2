-- Each verified extract's id range against the one before it.
with named as (
    select file_path, regexp_extract(
        file_path, '^extracts/[^_]+_(.+)_(\d{1,18})_(\d{1,18})_\.csv\.match$', ['name', 'low', 'high']
    ) as part
    from landing_files
),
ranges as (
    select file_path, part.name as table_name, part.low::bigint as range_lo, part.high::bigint as range_hi
    from named where part.name <> ''
),
judged as (
    select
        *,
        lag(range_hi) over (partition by table_name order by range_lo, range_hi, file_path) as previous_hi,
        case
            when previous_hi is null then 'first'
            when range_lo = previous_hi + 1 then 'ok'
            when range_lo > previous_hi + 1 then 'gap'
            else 'overlap'
        end as finding,
        if(finding = 'gap', range_lo - previous_hi - 1, 0) as missing_ids
    from ranges
)
select *, bool_and(finding in ('first', 'ok')) over (partition by table_name) as table_continuous from judged
