-- Face-to-face consultations ('true' exactly) per case, with the newest matching stamp.
WITH i AS (SELECT DISTINCT programinstanceid FROM programinstance WHERE programid = 81),
     c AS (SELECT DISTINCT programstageinstanceid, programinstanceid
           FROM programstageinstance WHERE programstageid = 502 AND NOT deleted),
     v AS (SELECT DISTINCT v.* FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid
           WHERE d.code = 'TK_MH53' AND v.value = 'true'),
     cells AS (SELECT c.programinstanceid, v.lastupdated
               FROM v JOIN c ON c.programstageinstanceid = v.programstageinstanceid)
SELECT i.programinstanceid, COUNT(cells.programinstanceid) AS matching, MAX(cells.lastupdated) AS newest
FROM i LEFT JOIN cells ON cells.programinstanceid = i.programinstanceid
GROUP BY i.programinstanceid
