-- Stored consultation count on the first live closure minus one, never below zero.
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
SELECT x.psi AS programstageinstanceid, (SELECT de FROM ids WHERE code = 'TK_MH52') AS dataelementid,
       'upsert' AS op, CAST(GREATEST(CAST(c.value AS BIGINT) - 1, 0) AS VARCHAR) AS value,
       'auto-generated' AS storedby, c.lu AS created, c.lu AS lastupdated
FROM firsts x JOIN cell c ON c.psi = x.psi AND c.code = 'TK_MH58'
WHERE x.st = 503 AND c.value IS NOT NULL
