-- Outcome-score cells read as numbers and written back as canonical number text.
WITH v AS (SELECT DISTINCT v.programstageinstanceid, v.value
           FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid
           WHERE d.code = 'TK_MH12' AND v.value IS NOT NULL),
     n AS (SELECT programstageinstanceid, value, CAST(value AS DECIMAL(18, 6)) AS number FROM v)
SELECT programstageinstanceid, value, number,
       regexp_replace(regexp_replace(CAST(number AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS canonical
FROM n
