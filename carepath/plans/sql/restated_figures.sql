-- Monthly consultations after each delivery that differ from those after the one before.
WITH deliveries AS (SELECT DISTINCT delivered FROM event_feed),
     states AS (SELECT d.delivered, arg_max(struct_pack(deleted, programstageid, executiondate), changeid) AS s
                FROM deliveries d JOIN event_feed f ON f.delivered <= d.delivered GROUP BY d.delivered, programstageinstanceid),
     months AS (SELECT DISTINCT date_trunc('month', s.executiondate)::DATE AS month FROM states),
     figures AS (SELECT d.delivered, m.month, count(s.s) AS n FROM deliveries d CROSS JOIN months m
                 LEFT JOIN states s ON s.delivered = d.delivered AND NOT s.s.deleted AND s.s.programstageid = 502
                   AND date_trunc('month', s.s.executiondate)::DATE IS NOT DISTINCT FROM m.month GROUP BY 1, 2),
     steps AS (SELECT *, n - lag(n, 1, 0) OVER (PARTITION BY month ORDER BY delivered) AS change FROM figures)
SELECT delivered, month, n AS consultations, change FROM steps WHERE change <> 0
