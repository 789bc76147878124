-- Archived diagnosis copy: to every closure, deleted ones included, never deleting.
WITH ev AS (SELECT DISTINCT programstageinstanceid AS psi, programinstanceid AS pi, programstageid AS st,
                   executiondate AS dt, created, lastupdated AS lu, deleted
            FROM programstageinstance),
     enr AS (SELECT DISTINCT programinstanceid AS pi FROM programinstance WHERE programid = 81),
     live AS (SELECT ev.* FROM ev JOIN enr USING (pi) WHERE NOT ev.deleted),
     firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pi, st
                                      ORDER BY dt ASC NULLS LAST, psi ASC) AS rn FROM live) WHERE rn = 1),
     lasts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pi, st
                                     ORDER BY dt DESC NULLS FIRST, psi DESC) AS rn FROM live) WHERE rn = 1),
     cell AS (SELECT DISTINCT v.programstageinstanceid AS psi, d.code, v.value, v.storedby, v.created,
                     v.lastupdated AS lu
              FROM trackedentitydatavalue v JOIN dataelement d ON d.dataelementid = v.dataelementid),
     ids AS (SELECT DISTINCT code, dataelementid AS de FROM dataelement WHERE code IS NOT NULL)
, src AS (SELECT * FROM (SELECT e.pi, v.value, v.storedby, v.created, v.lu,
                                row_number() OVER (PARTITION BY e.pi ORDER BY e.psi) AS rn
                         FROM ev e JOIN enr USING (pi) JOIN cell v ON v.psi = e.psi AND v.code = 'TK_MH5'
                         WHERE e.st = 501)
          WHERE rn = 1 AND value IS NOT NULL)
SELECT x.psi AS programstageinstanceid, (SELECT de FROM ids WHERE code = 'TK_MH5') AS dataelementid,
       'upsert' AS op, src.value, src.storedby, src.created, src.lu AS lastupdated
FROM ev x JOIN src ON src.pi = x.pi WHERE x.st = 503
