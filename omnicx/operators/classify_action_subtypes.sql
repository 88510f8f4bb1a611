-- Category of each action's stripped subtype code ('' when it is in no list).
WITH taxonomy(code, tipo) AS (
  SELECT unnest(codes), tipo FROM (VALUES
    ('FacturaElectronica', ['H3', 'B1', 'OW', 'AJ7', 'AJ8', 'AEU', 'AEV', 'VR', 'VT', '4G', '53', 'ABS', 'QM']),
    ('CambioCuenta', ['BBN', 'AEE', 'AET', 'VK', 'X7', 'A8']),
    ('CambioPotencia', ['ACV', 'AEW', 'YI', 'YJ', '23']),
    ('QuejasReclamaciones', ['GW', 'GX', 'ANW', 'ANZ', 'AOD', 'AOU', 'APJ', 'APM', 'APS', 'AT', 'BBD', 'BBQ', 'BQ',
      'DF', 'AJA', 'AKC', 'AKD', 'AKH', 'AKY', 'ALM', 'ALP', 'ALV', 'AMS', '60', '8S', '9F', 'ADN', 'AEY', 'QR', 'QW']),
    ('CertificadoE', ['BS', '6L', 'AEK', 'AG6', 'XJ', 'AA7']),
    ('JuntosContraElCancer', ['AD6', 'AD7', 'AD8', 'AD9', 'ADA'])) v(tipo, codes))
SELECT a.cod_accion_cliente, trim(a.cod_subtip_acc_cli, ' ') AS cod_subtip_acc_cli, coalesce(t.tipo, '') AS tipo
FROM actions a LEFT JOIN taxonomy t ON trim(a.cod_subtip_acc_cli, ' ') = t.code
