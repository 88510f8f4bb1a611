-- Presence flags of the three contact fields; empty text counts as present.
SELECT cod_cliente,
       CAST(dir_email IS NOT NULL AS INTEGER) AS mail1,
       CAST(dir_email_2 IS NOT NULL AS INTEGER) AS mail2,
       CAST(num_telefono IS NOT NULL AS INTEGER) AS telefono
FROM customers
