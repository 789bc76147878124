-- Outcome class of each closed case from the stored cells of its first live closure.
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
, mh AS (SELECT c.pi, MAX(CAST(v.value AS DECIMAL(18, 6))) AS mhos
         FROM live c JOIN cell v ON v.psi = c.psi AND v.code = 'TK_MH12' WHERE c.st = 502 GROUP BY c.pi),
     j AS (SELECT x.psi AS dst, mh.mhos, CAST(cg.value AS DECIMAL(18, 6)) AS cgi,
                  CAST(va.value AS DECIMAL(18, 6)) AS var, CAST(ag.value AS BIGINT) AS age,
                  CAST(n.value AS DECIMAL(18, 6)) AS n, GREATEST(va.lu, cg.lu) AS stamp
           FROM firsts x
           LEFT JOIN mh ON mh.pi = x.pi
           LEFT JOIN cell cg ON cg.psi = x.psi AND cg.code = 'TK_MH14'
           LEFT JOIN cell va ON va.psi = x.psi AND va.code = 'TK_MH39'
           LEFT JOIN cell ag ON ag.psi = x.psi AND ag.code = 'TK_MH36'
           LEFT JOIN cell n ON n.psi = x.psi AND n.code = 'TK_MH58'
           WHERE x.st = 503),
     g AS (SELECT *, COALESCE((var >= 4 AND age >= 15) OR (var >= 7 AND age < 15), FALSE) AS gain FROM j)
SELECT dst AS programstageinstanceid, (SELECT de FROM ids WHERE code = 'TK_MH21') AS dataelementid,
       'upsert' AS op,
       CASE WHEN n = 1 THEN '3'
            WHEN mhos > 0 AND cgi > 0 THEN CASE WHEN gain AND cgi < 4 THEN '2' ELSE '1' END
            WHEN mhos > 0 AND (cgi IS NULL OR cgi = 0) THEN CASE WHEN gain THEN '2' ELSE '1' END
            WHEN mhos = 0 AND cgi > 0 THEN CASE WHEN cgi < 4 THEN '2' ELSE '1' END
            ELSE '1' END AS value,
       'auto-generated' AS storedby, stamp AS created, stamp AS lastupdated
FROM g
