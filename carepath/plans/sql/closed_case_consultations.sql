-- Live consultations of each closed individual-program case, with their newest stamp.
WITH i AS (SELECT DISTINCT programinstanceid FROM programinstance WHERE programid = 81),
     x AS (SELECT DISTINCT programinstanceid FROM programstageinstance WHERE programstageid = 503 AND NOT deleted),
     c AS (SELECT DISTINCT programstageinstanceid, programinstanceid, lastupdated
           FROM programstageinstance WHERE programstageid = 502 AND NOT deleted)
SELECT i.programinstanceid, COUNT(c.programstageinstanceid) AS consultations, MAX(c.lastupdated) AS newest
FROM i JOIN x ON x.programinstanceid = i.programinstanceid
LEFT JOIN c ON c.programinstanceid = i.programinstanceid
GROUP BY i.programinstanceid
