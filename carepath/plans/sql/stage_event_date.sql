-- Date of each case's single first visit and single closure; several events are flagged.
WITH e AS (SELECT DISTINCT programstageinstanceid, programinstanceid, programstageid, executiondate
           FROM programstageinstance WHERE programstageid IN (501, 503)),
     i AS (SELECT DISTINCT programinstanceid FROM programinstance WHERE programid = 81)
SELECT e.programinstanceid, e.programstageid, COUNT(*) AS events,
       CASE WHEN COUNT(*) = 1 THEN MAX(e.executiondate) END AS executiondate,
       COUNT(*) > 1 AS ambiguous
FROM e JOIN i ON i.programinstanceid = e.programinstanceid
GROUP BY e.programinstanceid, e.programstageid
