-- Target element codes of the individual program as element ids.
WITH wanted(code) AS (VALUES ('TK_MH1'), ('TK_MH5'), ('TK_MH6'), ('TK_MH10'), ('TK_MH11'), ('TK_MH12'),
    ('TK_MH13'), ('TK_MH14'), ('TK_MH21'), ('TK_MH23'), ('TK_MH24'), ('TK_MH38'), ('TK_MH39'),
    ('TK_MH52'), ('TK_MH54'), ('TK_MH58'), ('TK_MH61'), ('TK_MH68'), ('TK_MH72'), ('TK_MH73'),
    ('TK_MH74'), ('TK_MH75'), ('TK_MH76'), ('TK_MH77'), ('tk_mh999'))
SELECT w.code, d.dataelementid
FROM wanted w LEFT JOIN (SELECT DISTINCT dataelementid, code FROM dataelement) d ON d.code = w.code
