-- Every recorded cell of the individual program with its event and element code.
WITH e AS (SELECT DISTINCT programstageinstanceid, programinstanceid, programstageid, executiondate, deleted
           FROM programstageinstance),
     i AS (SELECT DISTINCT programinstanceid FROM programinstance WHERE programid = 81)
SELECT DISTINCT e.programinstanceid, v.programstageinstanceid, e.programstageid, e.executiondate, e.deleted,
       v.dataelementid, d.code, v.value, v.lastupdated
FROM trackedentitydatavalue v
JOIN e ON e.programstageinstanceid = v.programstageinstanceid
JOIN i ON i.programinstanceid = e.programinstanceid
JOIN dataelement d ON d.dataelementid = v.dataelementid
