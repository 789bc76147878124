-- Which results a value edit since the last run affects, by case and element; the number of edits behind each.
WITH mark AS (SELECT COALESCE(MAX(executiondate), TIMESTAMP '2000-01-01 00:00:00') AS t FROM rule_runs),
     links(stage, source, targets) AS (VALUES
       (501, 1, [1]), (501, 5, [5]), (501, 6, [6]), (502, 10, [10]), (502, 11, [11]), (502, 12, [39, 21]),
       (502, 13, [13, 38]), (502, 14, [14, 21]), (502, 17, [72]), (502, 53, [74, 75, 54]), (502, 61, [61, 73, 77]),
       (502, 67, [68]), (503, 36, [21])),
     edits AS (SELECT DISTINCT e.programinstanceid AS pi, v.programstageinstanceid, v.dataelementid, e.programstageid AS stage
               FROM trackedentitydatavalue v JOIN programstageinstance e USING (programstageinstanceid)
               WHERE NOT e.deleted AND v.lastupdated > (SELECT t FROM mark))
SELECT pi AS programinstanceid, t.dataelementid, count(*) AS edits
FROM (SELECT pi, stage, d.code, unnest(l.targets) AS target FROM edits JOIN dataelement d USING (dataelementid)
      JOIN links l USING (stage) WHERE d.code = 'TK_MH' || l.source) x
JOIN dataelement t ON t.code = 'TK_MH' || x.target
WHERE pi IN (SELECT programinstanceid FROM programinstance WHERE programid = 81) GROUP BY 1, 2
