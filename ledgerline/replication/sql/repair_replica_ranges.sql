-- Every trip, with its range's size in the replica and whether the two sides' rows differ there.
WITH source AS (
    SELECT * EXCLUDE (contact_phone) REPLACE (distance_m::BIGINT AS distance_m, duration_s::BIGINT AS duration_s),
           id - (id % 200 + 200) % 200 AS range_lo
    FROM trips
), replica AS (
    SELECT *, id - (id % 200 + 200) % 200 AS range_lo FROM trips_replica
), drifted AS (
    (FROM source EXCEPT ALL FROM replica) UNION ALL (FROM replica EXCEPT ALL FROM source)
)
SELECT source.*, coalesce(held, 0) AS rows_before, range_lo IN (SELECT range_lo FROM drifted) AS reloaded
FROM source LEFT JOIN (SELECT range_lo, count(*) AS held FROM replica GROUP BY range_lo) USING (range_lo)
