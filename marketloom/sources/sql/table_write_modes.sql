SELECT step, write_mode, outcome,
       written * (SELECT count(*) FROM order_payments) AS rows_written,
       stored * (SELECT count(*) FROM order_payments) AS rows_after
FROM (VALUES (1, 'fail', 'written', 1, 1),
             (2, 'append', 'written', 1, 2),
             (3, 'fail', 'exists', 0, 2),
             (4, 'replace', 'written', 1, 1),
             (5, 'merge', 'invalid', 0, 1)) AS writes(step, write_mode, outcome, written, stored)
