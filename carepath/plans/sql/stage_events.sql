-- Live events of the consultation stage, named by its uid.
SELECT DISTINCT e.programstageinstanceid, e.programinstanceid, e.executiondate, e.created, e.lastupdated
FROM programstageinstance e
JOIN programstage s ON s.programstageid = e.programstageid
WHERE s.uid = 'Mn7pQr2StUv' AND NOT e.deleted
