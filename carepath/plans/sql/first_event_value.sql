-- Severity cell on each enrollment's first live consultation.
WITH c AS (SELECT DISTINCT programstageinstanceid, programinstanceid, executiondate
           FROM programstageinstance WHERE programstageid = 502 AND NOT deleted),
     f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY programinstanceid
                          ORDER BY executiondate ASC NULLS LAST, programstageinstanceid ASC) AS rn FROM c)
           WHERE rn = 1),
     v AS (SELECT DISTINCT v.* FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid
           WHERE d.code = 'TK_MH13')
SELECT f.programinstanceid, f.programstageinstanceid, v.value, v.storedby, v.created, v.lastupdated
FROM f JOIN v ON v.programstageinstanceid = f.programstageinstanceid
