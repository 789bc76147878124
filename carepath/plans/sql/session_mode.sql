-- Session mode from the stored face-to-face and remote counts on the first closure.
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
, j AS (SELECT x.psi AS dst,
               CASE WHEN t.value <> '0' AND r.value <> '0' THEN '2'
                    WHEN t.value <> '0' AND r.value = '0' THEN '1'
                    WHEN t.value = '0' AND r.value <> '0' THEN '3' END AS mode,
               GREATEST(t.lu, r.lu) AS stamp, s.psi IS NOT NULL AS stored
        FROM firsts x
        LEFT JOIN cell t ON t.psi = x.psi AND t.code = 'TK_MH75'
        LEFT JOIN cell r ON r.psi = x.psi AND r.code = 'TK_MH74'
        LEFT JOIN cell s ON s.psi = x.psi AND s.code = 'TK_MH54'
        WHERE x.st = 503)
SELECT dst AS programstageinstanceid, (SELECT de FROM ids WHERE code = 'TK_MH54') AS dataelementid,
       CASE WHEN mode IS NOT NULL THEN 'upsert' ELSE 'delete' END AS op, mode AS value,
       CASE WHEN mode IS NOT NULL THEN 'auto-generated' END AS storedby,
       CASE WHEN mode IS NOT NULL THEN stamp END AS created,
       CASE WHEN mode IS NOT NULL THEN stamp END AS lastupdated
FROM j WHERE mode IS NOT NULL OR stored
