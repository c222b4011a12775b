-- Adjustments not invoiced or of an unknown type, per branch and day.
SELECT branch_id, date_key,
       count(*) FILTER (WHERE NOT coalesce(is_invoiced, false)) AS n_uninvoiced,
       count(*) FILTER (WHERE NOT coalesce(type_id IN (1, 2, 3, 4), false)) AS n_unknown_type,
       CAST(sum(client_amount) AS DECIMAL(29,4)) AS amount
FROM billing_adjustments
WHERE NOT coalesce(is_invoiced, false) OR NOT coalesce(type_id IN (1, 2, 3, 4), false)
GROUP BY 1, 2
