-- Results on an older site's closures that change from the archived rules to the current program.
WITH ev AS (SELECT DISTINCT programstageinstanceid AS psi, programinstanceid AS pi, programstageid AS st,
                   executiondate AS dt, deleted FROM archived_event),
     cell AS (SELECT DISTINCT v.programstageinstanceid AS psi, d.code, v.value
              FROM archived_value v JOIN dataelement d USING (dataelementid)),
     tally AS (SELECT pi, count(*) FILTER (st = 502) AS consultations, count(*) FILTER (st IN (501, 502)) AS visits,
                      count(*) FILTER (st = 502 AND NOT deleted) AS live_consultations FROM ev GROUP BY pi),
     closure AS (SELECT x.psi, x.deleted, f.psi AS visit, NOT f.deleted AS live_visit, t.*, s.value AS diagnosis,
                        CAST(x.dt AS DATE) - CAST(f.dt AS DATE) AS days
                 FROM ev x JOIN tally t USING (pi) LEFT JOIN ev f ON f.pi = x.pi AND f.st = 501
                 LEFT JOIN cell s ON s.psi = f.psi AND s.code = 'TK_MH5' WHERE x.st = 503),
     archived AS (SELECT psi, 'TK_MH5' AS code, diagnosis AS value FROM closure WHERE diagnosis IS NOT NULL
                  UNION ALL SELECT psi, 'TK_MH52', CAST(consultations AS VARCHAR) FROM closure
                  UNION ALL SELECT psi, 'TK_MH58', CAST(visits AS VARCHAR) FROM closure
                  UNION ALL SELECT psi, 'TK_MH24', CAST(days AS VARCHAR) FROM closure),
     old AS (SELECT * FROM archived
             UNION ALL SELECT c.* FROM cell c SEMI JOIN closure USING (psi) ANTI JOIN archived a ON a.psi = c.psi AND a.code = c.code
             WHERE c.code IN ('TK_MH5', 'TK_MH24', 'TK_MH52', 'TK_MH58')),
     written AS (SELECT psi, 'TK_MH5' AS code, diagnosis AS value FROM closure WHERE NOT deleted AND live_visit
                 UNION ALL SELECT psi, 'TK_MH24', CAST(days AS VARCHAR) FROM closure
                 WHERE NOT deleted AND live_visit AND days IS NOT NULL
                 UNION ALL SELECT psi, 'TK_MH58', CAST(live_consultations AS VARCHAR) FROM closure WHERE NOT deleted
                 UNION ALL SELECT psi, 'TK_MH52', CAST(GREATEST(live_consultations - 1, 0) AS VARCHAR)
                 FROM closure WHERE NOT deleted),
     -- A diagnosis without a source is deleted.
     pair AS (SELECT w.psi, w.code, o.psi IS NOT NULL AS had, o.value AS old_value,
                     w.value IS NOT NULL AS has, w.value AS new_value
              FROM written w LEFT JOIN old o ON o.psi = w.psi AND o.code = w.code)
SELECT psi AS programstageinstanceid, d.dataelementid, old_value, new_value,
       CASE WHEN NOT had THEN 'added' WHEN NOT has THEN 'removed' ELSE 'changed' END AS change
FROM pair JOIN dataelement d USING (code)
WHERE (had OR has) AND (had <> has OR old_value IS DISTINCT FROM new_value)
