-- Rows, distinct rows, NULL keys, orphans and conflicting keys of every extract table.
SELECT 'program' AS "table", (SELECT COUNT(*) FROM program) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM program)) AS distinct_rows,
       (SELECT COUNT(*) FROM program WHERE programid IS NULL) AS key_nulls, 0 AS orphans,
       (SELECT COUNT(*) FROM (SELECT programid FROM (SELECT DISTINCT * FROM program)
                              GROUP BY programid HAVING COUNT(*) > 1)) AS conflicts
UNION ALL
SELECT 'programstage', (SELECT COUNT(*) FROM programstage),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM programstage)),
       (SELECT COUNT(*) FROM programstage WHERE programstageid IS NULL),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM programstage) s
        WHERE s.programid IS NULL OR s.programid NOT IN (SELECT programid FROM program WHERE programid IS NOT NULL)),
       (SELECT COUNT(*) FROM (SELECT programstageid FROM (SELECT DISTINCT * FROM programstage)
                              GROUP BY programstageid HAVING COUNT(*) > 1))
UNION ALL
SELECT 'dataelement', (SELECT COUNT(*) FROM dataelement),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dataelement)),
       (SELECT COUNT(*) FROM dataelement WHERE dataelementid IS NULL), 0,
       (SELECT COUNT(*) FROM (SELECT dataelementid FROM (SELECT DISTINCT * FROM dataelement)
                              GROUP BY dataelementid HAVING COUNT(*) > 1))
UNION ALL
SELECT 'programinstance', (SELECT COUNT(*) FROM programinstance),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM programinstance)),
       (SELECT COUNT(*) FROM programinstance WHERE programinstanceid IS NULL),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM programinstance) s
        WHERE s.programid IS NULL OR s.programid NOT IN (SELECT programid FROM program WHERE programid IS NOT NULL)),
       (SELECT COUNT(*) FROM (SELECT programinstanceid FROM (SELECT DISTINCT * FROM programinstance)
                              GROUP BY programinstanceid HAVING COUNT(*) > 1))
UNION ALL
SELECT 'programstageinstance', (SELECT COUNT(*) FROM programstageinstance),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM programstageinstance)),
       (SELECT COUNT(*) FROM programstageinstance WHERE programstageinstanceid IS NULL),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM programstageinstance) s
        WHERE s.programinstanceid IS NULL
           OR s.programinstanceid NOT IN (SELECT programinstanceid FROM programinstance WHERE programinstanceid IS NOT NULL)
           OR s.programstageid IS NULL
           OR s.programstageid NOT IN (SELECT programstageid FROM programstage WHERE programstageid IS NOT NULL)),
       (SELECT COUNT(*) FROM (SELECT programstageinstanceid FROM (SELECT DISTINCT * FROM programstageinstance)
                              GROUP BY programstageinstanceid HAVING COUNT(*) > 1))
UNION ALL
SELECT 'trackedentitydatavalue', (SELECT COUNT(*) FROM trackedentitydatavalue),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trackedentitydatavalue)),
       (SELECT COUNT(*) FROM trackedentitydatavalue WHERE programstageinstanceid IS NULL),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trackedentitydatavalue) s
        WHERE s.programstageinstanceid IS NULL
           OR s.programstageinstanceid NOT IN (SELECT programstageinstanceid FROM programstageinstance
                                               WHERE programstageinstanceid IS NOT NULL)
           OR s.dataelementid IS NULL
           OR s.dataelementid NOT IN (SELECT dataelementid FROM dataelement WHERE dataelementid IS NOT NULL)),
       (SELECT COUNT(*) FROM (SELECT programstageinstanceid, dataelementid
                              FROM (SELECT DISTINCT * FROM trackedentitydatavalue)
                              GROUP BY programstageinstanceid, dataelementid HAVING COUNT(*) > 1))
UNION ALL
SELECT 'rule_runs', (SELECT COUNT(*) FROM rule_runs),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rule_runs)),
       (SELECT COUNT(*) FROM rule_runs WHERE id IS NULL), 0,
       (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM rule_runs) GROUP BY id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'rule_settings', (SELECT COUNT(*) FROM rule_settings),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rule_settings)),
       (SELECT COUNT(*) FROM rule_settings WHERE name IS NULL), 0,
       (SELECT COUNT(*) FROM (SELECT name FROM (SELECT DISTINCT * FROM rule_settings)
                              GROUP BY name HAVING COUNT(*) > 1))
