-- Exact decimal mean invoice amount per pair, rounded half-up (away from zero) to 6 decimals.
WITH g AS (
  SELECT cod_cliente, cod_contrato,
         CAST(sum(CAST(imp_total_factu * 100 AS HUGEINT)) AS HUGEINT) * 10000 AS q,
         count(imp_total_factu) AS c
  FROM invoices GROUP BY cod_cliente, cod_contrato)
SELECT cod_cliente, cod_contrato,
       CASE WHEN c = 0 THEN NULL ELSE
         CAST(CAST(sign(q) * ((2 * abs(q) + c) // (2 * c)) AS DECIMAL(28, 0)) * CAST(0.000001 AS DECIMAL(7, 6))
              AS DECIMAL(22, 6)) END AS importe_medio
FROM g
