-- The child score correction over every changed enrollment, unless its marker is set.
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
, kids AS (SELECT e.psi FROM ev e JOIN enr USING (pi)
           JOIN cell ag ON ag.psi = e.psi AND ag.code = 'TK_MH36'
           WHERE e.st = 502 AND CAST(ag.value AS BIGINT) < 15 AND NOT EXISTS (SELECT 1 FROM rule_settings WHERE name = 'MHOS_correction')
             AND e.pi IN (SELECT programinstanceid FROM programstageinstance
                          WHERE lastupdated > TIMESTAMP '2000-01-01 00:00:00')),
     items AS (SELECT psi, SUM(CAST(value AS DECIMAL(18, 6))) AS s FROM cell
               WHERE code IN ('TK_MH87', 'TK_MH88', 'TK_MH89', 'TK_MH90', 'TK_MH91', 'TK_MH92', 'TK_MH93',
                              'TK_MH94', 'TK_MH96', 'TK_MH97', 'TK_MH98', 'TK_MH99', 'TK_MH100')
               GROUP BY psi),
     nine AS (SELECT psi, CAST(value AS DECIMAL(18, 6)) AS v, lu FROM cell WHERE code = 'TK_MH95'),
     scored AS (SELECT k.psi, GREATEST(COALESCE(items.s, 0), 0) - GREATEST(COALESCE(nine.v, 0), 0) AS score,
                       COALESCE(nine.lu, TIMESTAMP '2025-04-01 00:00:00') AS stamp
                FROM kids k LEFT JOIN items ON items.psi = k.psi LEFT JOIN nine ON nine.psi = k.psi)
SELECT psi AS programstageinstanceid, (SELECT de FROM ids WHERE code = 'TK_MH12') AS dataelementid,
       'upsert' AS op, regexp_replace(regexp_replace(CAST(CAST(score AS DECIMAL(18, 6)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS value, 'auto-generated' AS storedby,
       stamp AS created, stamp AS lastupdated
FROM scored
