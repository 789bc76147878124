-- First visit paired with the first closure, with the diagnosis cell of the first visit.
WITH e AS (SELECT DISTINCT programstageinstanceid, programinstanceid, programstageid, executiondate
           FROM programstageinstance WHERE NOT deleted AND programstageid IN (501, 503)),
     r AS (SELECT *, row_number() OVER (PARTITION BY programinstanceid, programstageid
                                        ORDER BY executiondate ASC NULLS LAST, programstageinstanceid) AS rn FROM e),
     i AS (SELECT DISTINCT programinstanceid FROM programinstance WHERE programid = 81),
     dx AS (SELECT DISTINCT v.programstageinstanceid, v.value
            FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid
            WHERE d.code = 'TK_MH5')
SELECT f.programinstanceid, f.programstageinstanceid AS source_event, x.programstageinstanceid AS target_event,
       dx.value AS diagnosis
FROM r f JOIN r x ON x.programinstanceid = f.programinstanceid
JOIN i ON i.programinstanceid = f.programinstanceid
LEFT JOIN dx ON dx.programstageinstanceid = f.programstageinstanceid
WHERE f.programstageid = 501 AND f.rn = 1 AND x.programstageid = 503 AND x.rn = 1
