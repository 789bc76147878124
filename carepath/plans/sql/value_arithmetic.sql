-- Follow-ups and mean days between sessions from each live closure's stored cells.
WITH x AS (SELECT DISTINCT programstageinstanceid FROM programstageinstance
           WHERE programstageid = 503 AND NOT deleted),
     v AS (SELECT DISTINCT v.programstageinstanceid, d.code, v.value
           FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid
           WHERE d.code IN ('TK_MH58', 'TK_MH24', 'TK_MH52')),
     p AS (SELECT x.programstageinstanceid,
                  CAST(MAX(CASE WHEN v.code = 'TK_MH58' THEN v.value END) AS DECIMAL(18, 6)) AS n,
                  CAST(MAX(CASE WHEN v.code = 'TK_MH24' THEN v.value END) AS DECIMAL(18, 6)) AS len,
                  CAST(MAX(CASE WHEN v.code = 'TK_MH52' THEN v.value END) AS DECIMAL(18, 6)) AS f
           FROM x LEFT JOIN v ON v.programstageinstanceid = x.programstageinstanceid
           GROUP BY x.programstageinstanceid),
     r AS (SELECT programstageinstanceid,
                  CASE WHEN n IS NOT NULL THEN GREATEST(n - 1, 0) END AS followups,
                  CASE WHEN len IS NULL OR f IS NULL THEN NULL
                       WHEN f = 0 THEN CAST(0 AS DECIMAL(18, 6))
                       ELSE ROUND(CAST(len AS DECIMAL(38, 20)) / CAST(f AS DECIMAL(38, 20)), 6) END AS mean_gap
           FROM p)
SELECT programstageinstanceid,
       regexp_replace(regexp_replace(CAST(CAST(followups AS DECIMAL(18, 6)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS followups,
       regexp_replace(regexp_replace(CAST(CAST(mean_gap AS DECIMAL(18, 6)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS mean_gap
FROM r
