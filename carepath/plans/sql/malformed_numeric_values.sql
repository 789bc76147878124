-- Cells the program reads as numbers whose text does not parse.
WITH e AS (SELECT DISTINCT programstageinstanceid, programinstanceid FROM programstageinstance),
     i AS (SELECT DISTINCT programinstanceid FROM programinstance WHERE programid = 81),
     v AS (SELECT DISTINCT v.programstageinstanceid, v.dataelementid, d.code, v.value
           FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid
           WHERE v.value IS NOT NULL
             AND d.code IN ('TK_MH12', 'TK_MH13', 'TK_MH14', 'TK_MH23', 'TK_MH24', 'TK_MH36', 'TK_MH39',
                            'TK_MH52', 'TK_MH58', 'TK_MH67', 'TK_MH87', 'TK_MH88', 'TK_MH89', 'TK_MH90',
                            'TK_MH91', 'TK_MH92', 'TK_MH93', 'TK_MH94', 'TK_MH95', 'TK_MH96', 'TK_MH97',
                            'TK_MH98', 'TK_MH99', 'TK_MH100'))
SELECT v.programstageinstanceid, v.dataelementid, v.code, v.value
FROM v JOIN e ON e.programstageinstanceid = v.programstageinstanceid
JOIN i ON i.programinstanceid = e.programinstanceid
WHERE NOT regexp_full_match(trim(v.value),
        CASE WHEN v.code IN ('TK_MH36', 'TK_MH58', 'TK_MH67', 'TK_MH87', 'TK_MH88', 'TK_MH89', 'TK_MH90',
                             'TK_MH91', 'TK_MH92', 'TK_MH93', 'TK_MH94', 'TK_MH95', 'TK_MH96', 'TK_MH97',
                             'TK_MH98', 'TK_MH99', 'TK_MH100')
             THEN '[+-]?[0-9]+' ELSE '[+-]?[0-9]+(\.[0-9]+)?' END)
