-- Live consultations holding at least one psychiatric-referral cell.
SELECT DISTINCT e.programstageinstanceid, e.programinstanceid
FROM programstageinstance e
JOIN programstage s ON s.programstageid = e.programstageid
WHERE s.uid = 'Mn7pQr2StUv' AND NOT e.deleted
  AND EXISTS (SELECT 1 FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid
              WHERE v.programstageinstanceid = e.programstageinstanceid AND d.code = 'TK_MH61')
