-- Closed cases by closing month and condition at exit, read from each case's first live closure.
WITH enr AS (SELECT DISTINCT programinstanceid FROM programinstance WHERE programid = 81),
     closure AS (SELECT DISTINCT e.programinstanceid AS pi, e.programstageinstanceid AS psi, e.executiondate AS dt
                 FROM programstageinstance e JOIN enr USING (programinstanceid)
                 WHERE e.programstageid = 503 AND NOT e.deleted),
     firsts AS (SELECT * FROM closure
                QUALIFY row_number() OVER (PARTITION BY pi ORDER BY dt ASC NULLS LAST, psi) = 1),
     cell AS (SELECT DISTINCT v.programstageinstanceid AS psi, d.code, v.value
              FROM trackedentitydatavalue v JOIN dataelement d USING (dataelementid))
SELECT CAST(date_trunc('month', f.dt) AS DATE) AS month, o.value AS outcome, count(*) AS cases,
       avg(CAST(l.value AS DOUBLE)) AS mean_days, avg(CAST(n.value AS DOUBLE)) AS mean_consultations
FROM firsts f
LEFT JOIN cell o ON o.psi = f.psi AND o.code = 'TK_MH21'
LEFT JOIN cell l ON l.psi = f.psi AND l.code = 'TK_MH24'
LEFT JOIN cell n ON n.psi = f.psi AND n.code = 'TK_MH58'
GROUP BY 1, 2
