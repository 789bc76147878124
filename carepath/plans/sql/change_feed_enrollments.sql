-- Distinct event rows per individual-program enrollment on the feed, with the newest stamp.
WITH e AS (SELECT DISTINCT programstageinstanceid, programinstanceid, lastupdated FROM programstageinstance),
     i AS (SELECT DISTINCT programinstanceid FROM programinstance WHERE programid = 81)
SELECT e.programinstanceid, COUNT(*) AS changes, MAX(e.lastupdated) AS newest
FROM e JOIN i ON i.programinstanceid = e.programinstanceid
GROUP BY e.programinstanceid
