-- High-water mark of the run log and the number of logged runs.
SELECT COALESCE(MAX(executiondate), TIMESTAMP '2000-01-01 00:00:00') AS mark, COUNT(*) AS runs
FROM rule_runs
