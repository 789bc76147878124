-- First live consultation per enrollment: earliest date, undated last, smaller id on ties.
WITH c AS (SELECT DISTINCT programstageinstanceid, programinstanceid, executiondate
           FROM programstageinstance WHERE programstageid = 502 AND NOT deleted),
     r AS (SELECT *, row_number() OVER (PARTITION BY programinstanceid
                                        ORDER BY executiondate ASC NULLS LAST, programstageinstanceid ASC) AS rn
           FROM c)
SELECT programinstanceid, programstageinstanceid, executiondate FROM r WHERE rn = 1
