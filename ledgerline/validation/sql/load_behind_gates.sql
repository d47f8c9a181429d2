-- Each delivery's three measures, and running totals over the deliveries that pass.
WITH deliveries AS (
    SELECT place, delivery, count(id) AS delivered_rows,
           count(id) FILTER (fare >= 0) AS usable, count(duration_s) AS filled, coalesce(sum(fare), 0) AS fare
    FROM (VALUES (1, 'ended'), (2, 'refunded'), (3, 'open'), (4, 'other')) AS offered(place, delivery)
    LEFT JOIN trips ON delivery = CASE WHEN status IN ('ended', 'refunded', 'open') THEN status ELSE 'other' END
    GROUP BY ALL
), judged AS (
    SELECT *, delivered_rows > 0 AND 10 * least(usable, filled) >= 9 * delivered_rows AS committed FROM deliveries
), loaded AS (
    SELECT *, sum(if(committed, delivered_rows, 0)) OVER (ORDER BY place)::BIGINT AS target_rows,
           sum(if(committed, fare, 0)) OVER (ORDER BY place)::DECIMAL(20, 2) AS target_fare
    FROM judged
), tests AS (
    SELECT *, unnest(['has_rows', 'fare_usable', 'duration_filled']) AS test_name,
           unnest([delivered_rows, usable, filled]) AS measured
    FROM loaded
)
SELECT delivery, test_name, delivered_rows, measured,
       delivered_rows > 0 AND 10 * measured >= 9 * delivered_rows AS passed, committed, target_rows, target_fare
FROM tests
