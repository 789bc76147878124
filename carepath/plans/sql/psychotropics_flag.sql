-- Whether any live consultation recorded psychotropic treatment ('true' exactly).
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
, m AS (SELECT c.pi, COUNT(*) AS n, MAX(v.lu) AS newest
        FROM live c JOIN cell v ON v.psi = c.psi AND v.code = 'TK_MH17'
        WHERE c.st = 502 AND v.value = 'true' GROUP BY c.pi)
SELECT x.psi AS programstageinstanceid, (SELECT de FROM ids WHERE code = 'TK_MH72') AS dataelementid,
       'upsert' AS op, CASE WHEN m.n > 0 THEN 'true' ELSE 'false' END AS value,
       'auto-generated' AS storedby,
       CASE WHEN m.n > 0 THEN m.newest END AS created, CASE WHEN m.n > 0 THEN m.newest END AS lastupdated
FROM firsts x LEFT JOIN m ON m.pi = x.pi WHERE x.st = 503
