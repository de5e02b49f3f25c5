-- The readable times of all frames, also of those without zones.
SELECT DISTINCT
       TRY_CAST(props.frame_time || if(regexp_matches(props.frame_time, ':.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
           AS frame_time
FROM weather_frames
WHERE frame_time IS NOT NULL
