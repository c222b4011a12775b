-- Current dispatch table: the newest version of every dispatch.
SELECT * FROM dispatches
QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
