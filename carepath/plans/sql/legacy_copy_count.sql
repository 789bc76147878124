-- Archived counts on every closure, deleted events counted, stamped with the run time.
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
, cnt AS (SELECT pi, COUNT(CASE WHEN st = 502 THEN 1 END) AS c, COUNT(CASE WHEN st IN (501, 502) THEN 1 END) AS cf
          FROM ev GROUP BY pi),
     x AS (SELECT e.psi, e.pi FROM ev e JOIN enr USING (pi) WHERE e.st = 503)
SELECT x.psi AS programstageinstanceid, (SELECT de FROM ids WHERE code = 'TK_MH52') AS dataelementid,
       'upsert' AS op, CAST(COALESCE(cnt.c, 0) AS VARCHAR) AS value, 'auto-generated' AS storedby,
       TIMESTAMP '2025-04-01 00:00:00' AS created, TIMESTAMP '2025-04-01 00:00:00' AS lastupdated
FROM x LEFT JOIN cnt ON cnt.pi = x.pi
UNION ALL
SELECT x.psi, (SELECT de FROM ids WHERE code = 'TK_MH58'), 'upsert', CAST(COALESCE(cnt.cf, 0) AS VARCHAR),
       'auto-generated', TIMESTAMP '2025-04-01 00:00:00', TIMESTAMP '2025-04-01 00:00:00'
FROM x LEFT JOIN cnt ON cnt.pi = x.pi
