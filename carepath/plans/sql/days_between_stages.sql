-- Days from the first visit to the first closure, with the newer of the two event stamps.
WITH e AS (SELECT DISTINCT programstageinstanceid, programinstanceid, programstageid, executiondate, lastupdated
           FROM programstageinstance WHERE NOT deleted AND programstageid IN (501, 503)),
     r AS (SELECT *, row_number() OVER (PARTITION BY programinstanceid, programstageid
                                        ORDER BY executiondate ASC NULLS LAST, programstageinstanceid) AS rn FROM e),
     i AS (SELECT DISTINCT programinstanceid FROM programinstance WHERE programid = 81)
SELECT f.programinstanceid,
       CAST(CAST(x.executiondate AS DATE) - CAST(f.executiondate AS DATE) AS INTEGER) AS days,
       GREATEST(f.lastupdated, x.lastupdated) AS stamp
FROM r f JOIN r x ON x.programinstanceid = f.programinstanceid
JOIN i ON i.programinstanceid = f.programinstanceid
WHERE f.programstageid = 501 AND f.rn = 1 AND x.programstageid = 503 AND x.rn = 1
