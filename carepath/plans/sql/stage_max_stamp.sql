-- Each live consultation with the newest stamp among its enrollment's live consultations.
WITH c AS (SELECT DISTINCT programstageinstanceid, programinstanceid, lastupdated
           FROM programstageinstance WHERE programstageid = 502 AND NOT deleted)
SELECT programstageinstanceid, programinstanceid,
       MAX(lastupdated) OVER (PARTITION BY programinstanceid) AS case_newest
FROM c
