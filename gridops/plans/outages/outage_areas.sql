-- uses: meters_with_outage
WITH RECURSIVE dark AS (
    SELECT meter_id, longitude AS lon, latitude AS lat FROM meters SEMI JOIN meters_with_outage USING (meter_id)
), links AS (
    SELECT a.meter_id AS here, b.meter_id AS there
    FROM dark a, dark b
    WHERE 2 * 6371008.8 * asin(sqrt(
           sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
       )) <= 500
), reachable(meter_id, other) AS (
    SELECT meter_id, meter_id FROM dark
    UNION
    SELECT meter_id, there FROM reachable JOIN links ON here = other
)
SELECT meter_id, min(other) AS area_id, count(*) AS area_size FROM reachable GROUP BY meter_id
