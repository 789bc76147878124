-- First-event copies: first visit to closure, first consultation to first visit.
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
, copies(src_st, src_code, dst_st, dst_code) AS (VALUES
       (501, 'TK_MH5', 503, 'TK_MH5'), (501, 'TK_MH6', 503, 'TK_MH6'), (501, 'TK_MH1', 503, 'TK_MH1'),
       (502, 'TK_MH11', 501, 'TK_MH11'), (502, 'TK_MH10', 501, 'TK_MH10'), (502, 'TK_MH13', 501, 'TK_MH13'),
       (502, 'TK_MH61', 501, 'TK_MH61')),
     pairs AS (SELECT c.*, s.psi AS src, t.psi AS dst
               FROM copies c JOIN firsts s ON s.st = c.src_st JOIN firsts t ON t.st = c.dst_st AND t.pi = s.pi),
     j AS (SELECT p.dst, p.dst_code, sc.value, sc.storedby, sc.created, sc.lu, tc.psi IS NOT NULL AS stored
           FROM pairs p
           LEFT JOIN cell sc ON sc.psi = p.src AND sc.code = p.src_code
           LEFT JOIN cell tc ON tc.psi = p.dst AND tc.code = p.dst_code)
SELECT j.dst AS programstageinstanceid, ids.de AS dataelementid,
       CASE WHEN j.value IS NOT NULL THEN 'upsert' ELSE 'delete' END AS op,
       j.value,
       CASE WHEN j.value IS NOT NULL THEN j.storedby END AS storedby,
       CASE WHEN j.value IS NOT NULL THEN j.created END AS created,
       CASE WHEN j.value IS NOT NULL THEN j.lu END AS lastupdated
FROM j JOIN ids ON ids.code = j.dst_code
WHERE j.value IS NOT NULL OR j.stored
