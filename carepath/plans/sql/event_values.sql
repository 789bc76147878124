-- The fourteen child questionnaire items on every consultation.
SELECT DISTINCT v.programstageinstanceid, d.code, v.value, v.lastupdated
FROM trackedentitydatavalue v
JOIN dataelement d ON d.dataelementid = v.dataelementid
WHERE d.code IN ('TK_MH87', 'TK_MH88', 'TK_MH89', 'TK_MH90', 'TK_MH91', 'TK_MH92', 'TK_MH93',
                 'TK_MH94', 'TK_MH95', 'TK_MH96', 'TK_MH97', 'TK_MH98', 'TK_MH99', 'TK_MH100')
  AND v.programstageinstanceid IN (SELECT programstageinstanceid FROM programstageinstance
                                   WHERE programstageid = 502)
