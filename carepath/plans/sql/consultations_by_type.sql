-- Face-to-face and remote consultation counts on the first live closure.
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
, kinds(lit, dst_code) AS (VALUES ('true', 'TK_MH75'), ('false', 'TK_MH74')),
     m AS (SELECT c.pi, k.dst_code, COUNT(*) AS n, MAX(v.lu) AS newest
           FROM live c JOIN cell v ON v.psi = c.psi AND v.code = 'TK_MH53'
           JOIN kinds k ON v.value = k.lit WHERE c.st = 502 GROUP BY c.pi, k.dst_code)
SELECT x.psi AS programstageinstanceid, ids.de AS dataelementid, 'upsert' AS op,
       CAST(COALESCE(m.n, 0) AS VARCHAR) AS value, 'auto-generated' AS storedby,
       m.newest AS created, m.newest AS lastupdated
FROM firsts x CROSS JOIN kinds k
LEFT JOIN m ON m.pi = x.pi AND m.dst_code = k.dst_code
JOIN ids ON ids.code = k.dst_code
WHERE x.st = 503
