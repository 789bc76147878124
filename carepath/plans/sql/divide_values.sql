-- Mean days between sessions: stored length over stored follow-ups on the first closure.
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
, j AS (SELECT x.psi AS dst, CAST(n.value AS DECIMAL(18, 6)) AS num, CAST(d.value AS DECIMAL(18, 6)) AS den,
               n.value IS NOT NULL AND d.value IS NOT NULL AS both_present, GREATEST(n.lu, d.lu) AS stamp,
               t.psi IS NOT NULL AS stored
        FROM firsts x
        LEFT JOIN cell n ON n.psi = x.psi AND n.code = 'TK_MH24'
        LEFT JOIN cell d ON d.psi = x.psi AND d.code = 'TK_MH52'
        LEFT JOIN cell t ON t.psi = x.psi AND t.code = 'TK_MH23'
        WHERE x.st = 503),
     q AS (SELECT *, CASE WHEN den = 0 THEN CAST(0 AS DECIMAL(18, 6))
                          ELSE ROUND(CAST(num AS DECIMAL(38, 20)) / CAST(den AS DECIMAL(38, 20)), 6) END AS quotient
           FROM j WHERE both_present OR stored)
SELECT dst AS programstageinstanceid, (SELECT de FROM ids WHERE code = 'TK_MH23') AS dataelementid,
       CASE WHEN both_present THEN 'upsert' ELSE 'delete' END AS op,
       CASE WHEN both_present THEN regexp_replace(regexp_replace(CAST(CAST(quotient AS DECIMAL(18, 6)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') END AS value,
       CASE WHEN both_present THEN 'auto-generated' END AS storedby,
       CASE WHEN both_present THEN stamp END AS created,
       CASE WHEN both_present THEN stamp END AS lastupdated
FROM q
