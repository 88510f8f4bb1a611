-- Distinct non-NULL sessions per pair and UTC day of the hit.
WITH h AS (
  SELECT cliente, contrato, session_id,
         CAST(DATE '1970-01-01' + CAST(floor(fecha_evento / 86400000) AS INTEGER) AS DATE) AS dia
  FROM web_events)
SELECT cliente, contrato, CAST(year(dia) AS INTEGER) AS year, CAST(month(dia) AS INTEGER) AS month,
       CAST(day(dia) AS INTEGER) AS day, CAST(count(DISTINCT session_id) AS BIGINT) AS sesiones
FROM h GROUP BY cliente, contrato, dia
