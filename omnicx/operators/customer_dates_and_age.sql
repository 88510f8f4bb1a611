-- Customer dates as UTC calendar dates; no-date marker NULL in leaving and birth dates; age at 2019-04-01.
WITH d AS (
  SELECT cod_cliente,
         CAST(DATE '1970-01-01' + CAST(floor(fec_alta_cliente / 86400000) AS INTEGER) AS DATE) AS fec_alta_cliente,
         CAST(DATE '1970-01-01' + CAST(floor(fec_verificacion / 86400000) AS INTEGER) AS DATE) AS fec_verificacion,
         CAST(DATE '1970-01-01' + CAST(floor(nullif(fec_baja_cliente, 253370764800000) / 86400000) AS INTEGER) AS DATE) AS fec_baja_cliente,
         CAST(DATE '1970-01-01' + CAST(floor(nullif(fec_nac_cte, 253370764800000) / 86400000) AS INTEGER) AS DATE) AS fec_nac_cte
  FROM customers)
SELECT cod_cliente, fec_alta_cliente, fec_verificacion, fec_baja_cliente, fec_nac_cte,
       CAST(trunc(date_diff('day', fec_nac_cte, DATE '2019-04-01') / 365) AS INTEGER) AS edad
FROM d
