-- Individual-program enrollments with an event stamped after the run log's mark.
WITH mark AS (SELECT COALESCE(MAX(executiondate), TIMESTAMP '2000-01-01 00:00:00') AS t FROM rule_runs)
SELECT DISTINCT i.programinstanceid
FROM programinstance i
JOIN program p ON p.programid = i.programid
JOIN programstageinstance e ON e.programinstanceid = i.programinstanceid
WHERE p.uid = 'Wk2pQx7Lr4e' AND e.lastupdated > (SELECT t FROM mark)
