-- uses: tag_minutes
-- Every tag with a value in the 120 minutes before now, on all those minutes.
SELECT *
FROM (SELECT * FROM (SELECT DISTINCT tag, meter_id, metric FROM tag_minutes WHERE t < 120), range(120) axis(t))
LEFT JOIN tag_minutes USING (tag, meter_id, metric, t)
