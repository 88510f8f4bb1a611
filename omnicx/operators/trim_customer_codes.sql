-- The 21 customer code columns with leading and trailing spaces removed.
SELECT cod_cliente,
  trim(cod_cnae_cli, ' ') AS cod_cnae_cli, trim(cod_grupo_cliente, ' ') AS cod_grupo_cliente,
  trim(cod_moneda_dtf, ' ') AS cod_moneda_dtf, trim(cod_pais, ' ') AS cod_pais,
  trim(cod_segmento_1, ' ') AS cod_segmento_1, trim(cod_segmento_2, ' ') AS cod_segmento_2,
  trim(cod_segmento_3, ' ') AS cod_segmento_3, trim(cod_segmento_4, ' ') AS cod_segmento_4,
  trim(cod_segmento_5, ' ') AS cod_segmento_5, trim(cod_tip_pfd_imprim, ' ') AS cod_tip_pfd_imprim,
  trim(cod_tip_pfd_mensaj, ' ') AS cod_tip_pfd_mensaj, trim(tip_clase_cli, ' ') AS tip_clase_cli,
  trim(tip_cli_vulnerable, ' ') AS tip_cli_vulnerable, trim(tip_cliente, ' ') AS tip_cliente,
  trim(tip_docmto_ide, ' ') AS tip_docmto_ide, trim(tip_entidad_jur, ' ') AS tip_entidad_jur,
  trim(tip_est_civil, ' ') AS tip_est_civil, trim(tip_mercado_venta, ' ') AS tip_mercado_venta,
  trim(tip_propen_abandono, ' ') AS tip_propen_abandono, trim(tip_sexo, ' ') AS tip_sexo,
  trim(tip_sr_sra_empresa, ' ') AS tip_sr_sra_empresa
FROM customers
