-- Bus messages with their body as a JSON object, or null, and the time that the body states.
SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS document,
       document ->> CASE topic
           WHEN 'meter' THEN '$.telemetry.timestamp' WHEN 'weather' THEN '$.properties.timestamp' ELSE '$.timestamp'
       END AS stated,
       TRY_CAST(stated || if(regexp_matches(stated, ':.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
           AS event_time
FROM bus_messages
