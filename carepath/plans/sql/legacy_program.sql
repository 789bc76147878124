-- Cells that the archived four-rule refresh writes to every closure, as they stand after its merge.
WITH ev AS (SELECT DISTINCT programstageinstanceid AS psi, programinstanceid AS pi, programstageid AS st,
                   executiondate AS dt FROM archived_event),
     stored AS (SELECT DISTINCT * FROM archived_value),
     ids AS (SELECT DISTINCT code, dataelementid AS de FROM dataelement WHERE code IS NOT NULL),
     visit AS (SELECT * FROM ev WHERE st = 501),
     tally AS (SELECT pi, count(*) FILTER (st = 502) AS consultations, count(*) AS visits
               FROM ev WHERE st IN (501, 502) GROUP BY 1),
     run AS (SELECT TIMESTAMP '2025-04-01 00:00:00' AS t),
     written AS (
       SELECT x.psi, 'TK_MH5' AS code, v.value, v.storedby, v.created, v.lastupdated
       FROM ev x JOIN visit f USING (pi) JOIN stored v ON v.programstageinstanceid = f.psi
       JOIN ids ON ids.de = v.dataelementid AND ids.code = 'TK_MH5'
       WHERE x.st = 503 AND v.value IS NOT NULL
       UNION ALL
       SELECT x.psi, 'TK_MH52', CAST(COALESCE(t.consultations, 0) AS VARCHAR), 'auto-generated', run.t, run.t
       FROM ev x LEFT JOIN tally t USING (pi), run WHERE x.st = 503
       UNION ALL
       SELECT x.psi, 'TK_MH58', CAST(COALESCE(t.visits, 0) AS VARCHAR), 'auto-generated', run.t, run.t
       FROM ev x LEFT JOIN tally t USING (pi), run WHERE x.st = 503
       UNION ALL
       SELECT x.psi, 'TK_MH24', CAST(date_diff('day', CAST(f.dt AS DATE), CAST(x.dt AS DATE)) AS VARCHAR),
              'auto-generated', run.t, run.t
       FROM ev x LEFT JOIN visit f USING (pi), run WHERE x.st = 503)
SELECT w.psi AS programstageinstanceid, ids.de AS dataelementid, w.value,
       CASE WHEN s.dataelementid IS NULL THEN FALSE ELSE s.providedelsewhere END AS providedelsewhere,
       CASE WHEN s.dataelementid IS NULL THEN w.storedby ELSE s.storedby END AS storedby,
       CASE WHEN s.dataelementid IS NULL THEN w.created ELSE s.created END AS created,
       CASE WHEN s.dataelementid IS NULL THEN w.lastupdated ELSE s.lastupdated END AS lastupdated,
       CASE WHEN s.dataelementid IS NULL THEN 'insert' ELSE 'update' END AS action
FROM written w JOIN ids USING (code)
LEFT JOIN stored s ON s.programstageinstanceid = w.psi AND s.dataelementid = ids.de
