-- Age at the first consultation minus age at the first closure, on that closure.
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
, j AS (SELECT x.psi AS dst, CAST(a.value AS DECIMAL(18, 6)) - CAST(b.value AS DECIMAL(18, 6)) AS diff,
               a.value IS NOT NULL AND b.value IS NOT NULL AS both_present, GREATEST(a.lu, b.lu) AS stamp,
               t.psi IS NOT NULL AS stored
        FROM firsts c JOIN firsts x ON x.pi = c.pi AND x.st = 503
        LEFT JOIN cell a ON a.psi = c.psi AND a.code = 'TK_MH36'
        LEFT JOIN cell b ON b.psi = x.psi AND b.code = 'TK_MH36'
        LEFT JOIN cell t ON t.psi = x.psi AND t.code = 'TK_MH60'
        WHERE c.st = 502)
SELECT dst AS programstageinstanceid, (SELECT de FROM ids WHERE code = 'TK_MH60') AS dataelementid,
       CASE WHEN both_present THEN 'upsert' ELSE 'delete' END AS op,
       CASE WHEN both_present THEN regexp_replace(regexp_replace(CAST(CAST(diff AS DECIMAL(18, 6)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') END AS value,
       CASE WHEN both_present THEN 'auto-generated' END AS storedby,
       CASE WHEN both_present THEN stamp END AS created,
       CASE WHEN both_present THEN stamp END AS lastupdated
FROM j WHERE both_present OR stored
