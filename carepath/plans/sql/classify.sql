-- Whether each live closure's outcome-score change is a gain for the patient's age.
WITH x AS (SELECT DISTINCT programstageinstanceid FROM programstageinstance
           WHERE programstageid = 503 AND NOT deleted),
     v AS (SELECT DISTINCT v.programstageinstanceid, d.code, v.value
           FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid
           WHERE d.code IN ('TK_MH39', 'TK_MH36')),
     p AS (SELECT x.programstageinstanceid,
                  CAST(MAX(CASE WHEN v.code = 'TK_MH39' THEN v.value END) AS DECIMAL(18, 6)) AS var,
                  CAST(MAX(CASE WHEN v.code = 'TK_MH36' THEN v.value END) AS BIGINT) AS age
           FROM x LEFT JOIN v ON v.programstageinstanceid = x.programstageinstanceid
           GROUP BY x.programstageinstanceid)
SELECT programstageinstanceid,
       COALESCE((var >= 4 AND age >= 15) OR (var >= 7 AND age < 15), FALSE) AS gain
FROM p
