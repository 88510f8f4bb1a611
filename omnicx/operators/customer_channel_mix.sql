-- Distinct contacts per customer and channel, contacts linked to customers through customer-level actions.
WITH links AS (
  SELECT DISTINCT CAST(trim(cod_clave_entidad, ' ') AS BIGINT) AS cliente, trim(cod_interac_cli, ' ') AS contact
  FROM actions
  WHERE trim(cod_entidad, ' ') = 'T-CLIENTE' AND regexp_full_match(trim(cod_clave_entidad, ' '), '[0-9]+')
    AND CAST(CAST(trim(cod_clave_entidad, ' ') AS BIGINT) AS VARCHAR) = trim(cod_clave_entidad, ' ')),
contacts AS (SELECT DISTINCT trim(cod_interac_cli, ' ') AS contact, tip_canal FROM interactions)
SELECT l.cliente, c.tip_canal, CAST(count(DISTINCT l.contact) AS BIGINT) AS contactos
FROM links l JOIN contacts c ON l.contact = c.contact
GROUP BY l.cliente, c.tip_canal
