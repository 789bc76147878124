-- Live consultations per individual-program enrollment, with their newest stamp.
WITH i AS (SELECT DISTINCT programinstanceid FROM programinstance WHERE programid = 81),
     c AS (SELECT DISTINCT programstageinstanceid, programinstanceid, lastupdated
           FROM programstageinstance WHERE programstageid = 502 AND NOT deleted)
SELECT i.programinstanceid, COUNT(c.programstageinstanceid) AS n, MAX(c.lastupdated) AS newest
FROM i LEFT JOIN c ON c.programinstanceid = i.programinstanceid
GROUP BY i.programinstanceid
