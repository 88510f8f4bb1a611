-- Distinct non-NULL claim ids per pair.
SELECT cod_cliente, cod_contrato, CAST(count(DISTINCT num_reclamacion) AS BIGINT) AS reclamaciones
FROM claims GROUP BY cod_cliente, cod_contrato
