-- Length of intervention in days on the first live closure; unknown lengths write nothing.
WITH ev AS (SELECT DISTINCT programstageinstanceid AS psi, programinstanceid AS pi, programstageid AS st,
                   executiondate AS dt, created, lastupdated AS lu, deleted
            FROM programstageinstance),
     enr AS (SELECT DISTINCT programinstanceid AS pi FROM programinstance WHERE programid = 81),
     live AS (SELECT ev.* FROM ev JOIN enr USING (pi) WHERE NOT ev.deleted),
     firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pi, st
                                      ORDER BY dt ASC NULLS LAST, psi ASC) AS rn FROM live) WHERE rn = 1),
     lasts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pi, st
                                     ORDER BY dt DESC NULLS FIRST, psi DESC) AS rn FROM live) WHERE rn = 1),
     cell AS (SELECT DISTINCT v.programstageinstanceid AS psi, d.code, v.value, v.storedby, v.created,
                     v.lastupdated AS lu
              FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid),
     ids AS (SELECT DISTINCT code, dataelementid AS de FROM dataelement WHERE code IS NOT NULL)
, pairs AS (SELECT x.psi AS dst, CAST(x.dt AS DATE) - CAST(f.dt AS DATE) AS days, GREATEST(f.lu, x.lu) AS stamp
            FROM firsts f JOIN firsts x ON x.pi = f.pi WHERE f.st = 501 AND x.st = 503)
SELECT dst AS programstageinstanceid, (SELECT de FROM ids WHERE code = 'TK_MH24') AS dataelementid,
       'upsert' AS op, CAST(days AS VARCHAR) AS value, 'auto-generated' AS storedby,
       stamp AS created, stamp AS lastupdated
FROM pairs WHERE days IS NOT NULL
