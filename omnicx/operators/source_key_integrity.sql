-- Rows and rows whose customer-contract pair (or, for contracts, customer) is unknown; NULL keys always fail.
SELECT 'contracts' AS tabla, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.cod_cliente = k.cod_cliente)) AS BIGINT) AS huerfanas
FROM contracts k
UNION ALL
SELECT 'invoices', count(*), count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM contracts k WHERE k.cod_cliente = f.cod_cliente AND k.cod_contrato = f.cod_contrato)) FROM invoices f
UNION ALL
SELECT 'claims', count(*), count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM contracts k WHERE k.cod_cliente = f.cod_cliente AND k.cod_contrato = f.cod_contrato)) FROM claims f
UNION ALL
SELECT 'web_events', count(*), count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM contracts k WHERE k.cod_cliente = f.cliente AND k.cod_contrato = f.contrato)) FROM web_events f
UNION ALL
SELECT 'daily_sessions', count(*), count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM contracts k WHERE k.cod_cliente = f.cliente AND k.cod_contrato = f.contrato)) FROM daily_sessions f
