-- Enrollments a full refresh processes: every individual-program enrollment with events.
SELECT DISTINCT i.programinstanceid
FROM programinstance i JOIN programstageinstance e ON e.programinstanceid = i.programinstanceid
WHERE i.programid = 81 AND e.lastupdated > TIMESTAMP '2000-01-01 00:00:00'
