-- Highest outcome score, compared as numbers, on each case's live consultations.
WITH i AS (SELECT DISTINCT programinstanceid FROM programinstance WHERE programid = 81),
     c AS (SELECT DISTINCT programstageinstanceid, programinstanceid
           FROM programstageinstance WHERE programstageid = 502 AND NOT deleted),
     v AS (SELECT DISTINCT v.* FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid
           WHERE d.code = 'TK_MH12'),
     cells AS (SELECT c.programinstanceid, CAST(v.value AS DECIMAL(18, 6)) AS x
               FROM v JOIN c ON c.programstageinstanceid = v.programstageinstanceid)
SELECT i.programinstanceid, MAX(cells.x) AS mhos
FROM i LEFT JOIN cells ON cells.programinstanceid = i.programinstanceid
GROUP BY i.programinstanceid
