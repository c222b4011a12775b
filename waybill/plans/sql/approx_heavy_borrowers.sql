-- Borrowers holding at least one percent of all payment rows, with exact counts.
SELECT rtrim(hps_number) AS hps_number, count(*) AS est_rows
FROM payment_txns WHERE hps_number IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM payment_txns)
