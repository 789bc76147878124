-- Enrollments the streaming refresh recomputes: individual-program enrollments on the event feed.
SELECT DISTINCT i.programinstanceid
FROM programinstance i JOIN programstageinstance e ON e.programinstanceid = i.programinstanceid
WHERE i.programid = 81
