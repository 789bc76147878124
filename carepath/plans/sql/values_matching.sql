-- Face-to-face flags equal to exactly 'true'.
SELECT DISTINCT v.programstageinstanceid, v.lastupdated
FROM trackedentitydatavalue v
JOIN dataelement d ON d.dataelementid = v.dataelementid
WHERE d.code = 'TK_MH53' AND v.value = 'true'
