-- Group sessions of each case: number, first and last score with their difference, and a total.
WITH visit AS (SELECT DISTINCT programstageinstanceid AS psi, programinstanceid AS pi, executiondate AS dt, lastupdated AS lu
               FROM programstageinstance WHERE programstageid = 511 AND NOT deleted),
     placed AS (SELECT *, row_number() OVER (PARTITION BY pi ORDER BY dt ASC NULLS LAST, psi) AS up,
                       row_number() OVER (PARTITION BY pi ORDER BY dt DESC NULLS FIRST, psi DESC) AS down FROM visit),
     cell AS (SELECT DISTINCT v.programstageinstanceid AS psi, d.code, v.value
              FROM trackedentitydatavalue v JOIN dataelement d USING (dataelementid)),
     figures AS (SELECT pi, count(*) AS sessions, max(lu) AS newest,
                        max(s.value) FILTER (up = 1) AS first_value, max(s.value) FILTER (down = 1) AS last_value,
                        sum(CAST(t.value AS BIGINT)) AS total
                 FROM placed LEFT JOIN cell s ON s.psi = placed.psi AND s.code = 'TK_MH40'
                 LEFT JOIN cell t ON t.psi = placed.psi AND t.code = 'TK_MH41' GROUP BY pi)
SELECT e.programinstanceid, COALESCE(f.sessions, 0) AS sessions, f.newest, f.first_value, f.last_value,
       regexp_replace(CAST(CAST(f.first_value AS DECIMAL(18, 6)) - CAST(f.last_value AS DECIMAL(18, 6)) AS VARCHAR),
                      '\.?0*$', '') AS difference, CAST(f.total AS BIGINT) AS total
FROM (SELECT DISTINCT programinstanceid FROM programinstance WHERE programid = 82) e
LEFT JOIN figures f ON f.pi = e.programinstanceid
