-- Each event's enrollment and that enrollment's program.
SELECT DISTINCT e.programstageinstanceid, e.programinstanceid, i.programid
FROM programstageinstance e
LEFT JOIN (SELECT DISTINCT programinstanceid, programid FROM programinstance) i
       ON i.programinstanceid = e.programinstanceid
