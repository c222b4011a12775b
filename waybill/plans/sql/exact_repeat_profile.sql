-- Rows, distinct rows, extra copies and re-used first-column ids per raw table.
SELECT 'payment_txns' AS table_name, (SELECT count(*) FROM payment_txns) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_txns)) AS n_distinct,
       (SELECT count(*) FROM payment_txns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_txns)) AS n_extra_copies,
       (SELECT count(*) FROM (SELECT transaction_id FROM (SELECT DISTINCT * FROM payment_txns) WHERE transaction_id IS NOT NULL
                               GROUP BY 1 HAVING count(*) >= 2)) AS n_ids_reused
UNION ALL
SELECT 'posted_payments' AS table_name, (SELECT count(*) FROM posted_payments) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM posted_payments)) AS n_distinct,
       (SELECT count(*) FROM posted_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM posted_payments)) AS n_extra_copies,
       (SELECT count(*) FROM (SELECT transaction_ref FROM (SELECT DISTINCT * FROM posted_payments) WHERE transaction_ref IS NOT NULL
                               GROUP BY 1 HAVING count(*) >= 2)) AS n_ids_reused
UNION ALL
SELECT 'dispatches' AS table_name, (SELECT count(*) FROM dispatches) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatches)) AS n_distinct,
       (SELECT count(*) FROM dispatches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatches)) AS n_extra_copies,
       (SELECT count(*) FROM (SELECT dispatch_id FROM (SELECT DISTINCT * FROM dispatches) WHERE dispatch_id IS NOT NULL
                               GROUP BY 1 HAVING count(*) >= 2)) AS n_ids_reused
UNION ALL
SELECT 'dispatch_stops' AS table_name, (SELECT count(*) FROM dispatch_stops) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatch_stops)) AS n_distinct,
       (SELECT count(*) FROM dispatch_stops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatch_stops)) AS n_extra_copies,
       (SELECT count(*) FROM (SELECT stop_id FROM (SELECT DISTINCT * FROM dispatch_stops) WHERE stop_id IS NOT NULL
                               GROUP BY 1 HAVING count(*) >= 2)) AS n_ids_reused
UNION ALL
SELECT 'accessorial_charges' AS table_name, (SELECT count(*) FROM accessorial_charges) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM accessorial_charges)) AS n_distinct,
       (SELECT count(*) FROM accessorial_charges) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accessorial_charges)) AS n_extra_copies,
       (SELECT count(*) FROM (SELECT charge_id FROM (SELECT DISTINCT * FROM accessorial_charges) WHERE charge_id IS NOT NULL
                               GROUP BY 1 HAVING count(*) >= 2)) AS n_ids_reused
UNION ALL
SELECT 'driver_compensation' AS table_name, (SELECT count(*) FROM driver_compensation) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM driver_compensation)) AS n_distinct,
       (SELECT count(*) FROM driver_compensation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM driver_compensation)) AS n_extra_copies,
       (SELECT count(*) FROM (SELECT business_uid FROM (SELECT DISTINCT * FROM driver_compensation) WHERE business_uid IS NOT NULL
                               GROUP BY 1 HAVING count(*) >= 2)) AS n_ids_reused
UNION ALL
SELECT 'insurance_invoices' AS table_name, (SELECT count(*) FROM insurance_invoices) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM insurance_invoices)) AS n_distinct,
       (SELECT count(*) FROM insurance_invoices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM insurance_invoices)) AS n_extra_copies,
       (SELECT count(*) FROM (SELECT business_code FROM (SELECT DISTINCT * FROM insurance_invoices) WHERE business_code IS NOT NULL
                               GROUP BY 1 HAVING count(*) >= 2)) AS n_ids_reused
