-- Calendar days between each live consultation's visit date and its entry.
SELECT DISTINCT programstageinstanceid,
       CAST(CAST(created AS DATE) - CAST(executiondate AS DATE) AS INTEGER) AS delay_days
FROM programstageinstance WHERE programstageid = 502 AND NOT deleted
