-- Insurance invoice codes that text-match no contractor code.
SELECT business_code, count(*) AS n_rows, CAST(sum(weekly_amount) AS DECIMAL(29,4)) AS total
FROM insurance_invoices
WHERE lower(rtrim(business_code)) NOT IN (
    SELECT lower(rtrim(business_code)) FROM businesses WHERE business_code IS NOT NULL)
GROUP BY 1
