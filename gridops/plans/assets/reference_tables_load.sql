SELECT run_number::INT AS run_number, table_name,
       CASE WHEN run_number = 2 AND in_first_run THEN 'skipped' ELSE 'saved' END AS outcome, row_count, orphan_count
FROM range(1, 4) runs(run_number), (
    SELECT 'substations' AS table_name, true AS in_first_run, count(*) AS row_count, 0 AS orphan_count FROM substations
    UNION ALL
    SELECT 'feeders', true, count(*), count(*) FILTER (substation_id NOT IN (SELECT substation_id FROM substations))
    FROM feeders
    UNION ALL
    SELECT 'transformers', false, count(*), count(*) FILTER (feeder_id NOT IN (SELECT feeder_id FROM feeders))
    FROM transformers
    UNION ALL
    SELECT 'meters', false, count(*), count(*) FILTER (transformer_id NOT IN (SELECT transformer_id FROM transformers))
    FROM meters
)
WHERE run_number > 1 OR in_first_run
