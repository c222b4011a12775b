-- Workers compensation charges: invoices of November, the month of 2017-11-04.
WITH ins AS (
    SELECT business_code, CAST(weekly_amount AS DECIMAL(19,4)) AS price
    FROM (SELECT DISTINCT * FROM insurance_invoices WHERE month = 11)
)
SELECT * FROM ins
