-- Improvement cell on each enrollment's last live consultation.
WITH c AS (SELECT DISTINCT programstageinstanceid, programinstanceid, executiondate
           FROM programstageinstance WHERE programstageid = 502 AND NOT deleted),
     l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY programinstanceid
                          ORDER BY executiondate DESC NULLS FIRST, programstageinstanceid DESC) AS rn FROM c)
           WHERE rn = 1),
     v AS (SELECT DISTINCT v.* FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid
           WHERE d.code = 'TK_MH14')
SELECT l.programinstanceid, l.programstageinstanceid, v.value, v.storedby, v.created, v.lastupdated
FROM l JOIN v ON v.programstageinstanceid = l.programstageinstanceid
