-- uses: bus_documents
WITH messages AS (
    SELECT *, CASE WHEN document IS NULL THEN 'bad_json'
                   WHEN coalesce(document ->> 'VehicleID', '') = '' THEN 'no_vehicle'
                   WHEN event_time IS NULL THEN 'bad_time' END AS reject_reason
    FROM bus_documents WHERE topic = 'vehicle'
)
SELECT bus_offset, reject_reason, document ->> 'EventID' AS event_id, document ->> 'VehicleID' AS vehicle_id,
       document ->> 'JourneyID' AS journey_id,
       CASE json_type(document, 'DriverID')
           WHEN 'ARRAY' THEN document ->> '$.DriverID[0]' WHEN 'VARCHAR' THEN document ->> 'DriverID'
       END AS driver_id,
       event_time,
       [TRY_CAST(json_extract(document, '$.tire_pressure."' || tire || '"')::VARCHAR AS DOUBLE) FOR tire IN range(1, 7)]
           AS tire_psi,
       TRY_CAST((document -> 'lat')::VARCHAR AS DOUBLE) AS lat,
       TRY_CAST((document -> 'lon')::VARCHAR AS DOUBLE) AS lon,
       TRY_CAST((document -> 'vehicle_speed')::VARCHAR AS DOUBLE) AS vehicle_speed,
       TRY_CAST((document -> 'engine_rpm')::VARCHAR AS DOUBLE) AS engine_rpm,
       TRY_CAST((document -> 'fuel_level')::VARCHAR AS DOUBLE) AS fuel_level,
       TRY_CAST((document -> 'odometer')::VARCHAR AS DOUBLE) AS odometer
FROM messages WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT bus_offset, reject_reason FROM messages WHERE reject_reason IS NOT NULL
