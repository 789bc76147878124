-- Last live consultation per enrollment: latest date, undated counts as latest, larger id on ties.
WITH c AS (SELECT DISTINCT programstageinstanceid, programinstanceid, executiondate
           FROM programstageinstance WHERE programstageid = 502 AND NOT deleted),
     r AS (SELECT *, row_number() OVER (PARTITION BY programinstanceid
                                        ORDER BY executiondate DESC NULLS FIRST, programstageinstanceid DESC) AS rn
           FROM c)
SELECT programinstanceid, programstageinstanceid, executiondate FROM r WHERE rn = 1
