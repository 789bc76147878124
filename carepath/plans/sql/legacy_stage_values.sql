-- Outcome-score cells on every consultation, deleted events included.
WITH e AS (SELECT DISTINCT programstageinstanceid, programinstanceid, programstageid, deleted
           FROM programstageinstance)
SELECT DISTINCT e.programinstanceid, v.programstageinstanceid, v.value, v.storedby, v.lastupdated, e.deleted
FROM trackedentitydatavalue v
JOIN e ON e.programstageinstanceid = v.programstageinstanceid
JOIN dataelement d ON d.dataelementid = v.dataelementid
WHERE e.programstageid = 502 AND d.code = 'TK_MH12'
