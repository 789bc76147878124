-- Age cells on live consultations and closures.
WITH e AS (SELECT DISTINCT programstageinstanceid, programinstanceid, programstageid, deleted
           FROM programstageinstance)
SELECT DISTINCT e.programinstanceid, v.programstageinstanceid, e.programstageid, v.value, v.lastupdated
FROM trackedentitydatavalue v
JOIN e ON e.programstageinstanceid = v.programstageinstanceid
JOIN programstage s ON s.programstageid = e.programstageid
JOIN dataelement d ON d.dataelementid = v.dataelementid
WHERE s.uid IN ('Mn7pQr2StUv', 'Wx9yZa4BcDe') AND d.code = 'TK_MH36' AND NOT e.deleted
