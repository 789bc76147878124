-- Newest of two cell stamps on each live closure, plus 100 ms, and the run time as default.
WITH x AS (SELECT DISTINCT programstageinstanceid FROM programstageinstance
           WHERE programstageid = 503 AND NOT deleted),
     v AS (SELECT DISTINCT v.programstageinstanceid, d.code, v.lastupdated
           FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid
           WHERE d.code IN ('TK_MH39', 'TK_MH14')),
     p AS (SELECT x.programstageinstanceid, MAX(v.lastupdated) AS newest
           FROM x LEFT JOIN v ON v.programstageinstanceid = x.programstageinstanceid
           GROUP BY x.programstageinstanceid)
SELECT programstageinstanceid, newest, newest + INTERVAL 100 MILLISECOND AS plus_100ms,
       COALESCE(newest, TIMESTAMP '2025-04-01 00:00:00') AS or_run
FROM p
