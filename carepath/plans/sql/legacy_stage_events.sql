-- Every consultation event, soft-deleted ones included.
SELECT DISTINCT e.programstageinstanceid, e.programinstanceid, e.executiondate, e.lastupdated, e.deleted
FROM programstageinstance e
JOIN programstage s ON s.programstageid = e.programstageid
WHERE s.uid = 'Mn7pQr2StUv'
