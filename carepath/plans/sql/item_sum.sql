-- Per consultation: thirteen child items (not item nine) summed and floored at zero.
WITH c AS (SELECT DISTINCT programstageinstanceid FROM programstageinstance WHERE programstageid = 502),
     v AS (SELECT DISTINCT v.* FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid
           WHERE d.code IN ('TK_MH87', 'TK_MH88', 'TK_MH89', 'TK_MH90', 'TK_MH91', 'TK_MH92', 'TK_MH93',
                            'TK_MH94', 'TK_MH96', 'TK_MH97', 'TK_MH98', 'TK_MH99', 'TK_MH100'))
SELECT c.programstageinstanceid,
       CAST(GREATEST(COALESCE(SUM(CAST(v.value AS DECIMAL(18, 6))), 0), 0) AS DECIMAL(18, 6)) AS score,
       COALESCE(MAX(v.lastupdated), TIMESTAMP '2025-04-01 00:00:00') AS stamp
FROM c LEFT JOIN v ON v.programstageinstanceid = c.programstageinstanceid
GROUP BY c.programstageinstanceid
