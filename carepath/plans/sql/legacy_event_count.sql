-- Consultations, and consultations plus first visits, deleted events included.
WITH i AS (SELECT DISTINCT programinstanceid FROM programinstance WHERE programid = 81),
     e AS (SELECT DISTINCT programstageinstanceid, programinstanceid, programstageid
           FROM programstageinstance WHERE programstageid IN (501, 502))
SELECT i.programinstanceid,
       COUNT(CASE WHEN e.programstageid = 502 THEN 1 END) AS consultations,
       COUNT(e.programstageinstanceid) AS with_first_visits
FROM i LEFT JOIN e ON e.programinstanceid = i.programinstanceid
GROUP BY i.programinstanceid
