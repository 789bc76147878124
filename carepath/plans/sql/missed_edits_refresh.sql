-- Cases without an event stamped after the mark that hold live cells newer than all their events.
WITH mark AS (SELECT COALESCE(MAX(executiondate), TIMESTAMP '2000-01-01 00:00:00') AS t FROM rule_runs),
     quiet AS (SELECT programinstanceid AS pi, MAX(lastupdated) AS newest_event FROM programstageinstance
               WHERE programinstanceid IN (SELECT programinstanceid FROM programinstance WHERE programid = 81)
               GROUP BY 1 HAVING MAX(lastupdated) <= (SELECT t FROM mark)),
     edited AS (SELECT DISTINCT q.pi, v.programstageinstanceid, v.dataelementid, v.lastupdated
                FROM quiet q JOIN programstageinstance e ON e.programinstanceid = q.pi AND NOT e.deleted
                JOIN trackedentitydatavalue v ON v.programstageinstanceid = e.programstageinstanceid
                WHERE v.lastupdated > q.newest_event)
SELECT pi AS programinstanceid, count(*) AS cells, max(lastupdated) AS newest FROM edited GROUP BY 1
