-- Stored rows and exact repeated rows (NULLs equal) per source.
SELECT 'customers' AS tabla, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS repetidas FROM customers
UNION ALL SELECT 'contracts', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contracts)) FROM contracts
UNION ALL SELECT 'invoices', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices)) FROM invoices
UNION ALL SELECT 'claims', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM claims)) FROM claims
UNION ALL SELECT 'web_events', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_events)) FROM web_events
UNION ALL SELECT 'daily_sessions', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_sessions)) FROM daily_sessions
UNION ALL SELECT 'actions', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM actions)) FROM actions
UNION ALL SELECT 'interactions', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interactions)) FROM interactions
