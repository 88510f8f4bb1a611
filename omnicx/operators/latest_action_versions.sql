-- Current version per action id: latest modification (NULL lowest), then latest load date;
-- remaining ties go to the greatest row, column by column.
WITH d AS (SELECT DISTINCT * FROM actions WHERE cod_accion_cliente IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY cod_accion_cliente
    ORDER BY feh_fecha_modif DESC NULLS LAST, fec_carga DESC NULLS LAST, cod_interac_cli DESC NULLS LAST,
             cod_entidad DESC NULLS LAST, cod_clave_entidad DESC NULLS LAST, cod_subtip_acc_cli DESC NULLS LAST,
             feh_fecha_alta DESC NULLS LAST, cod_usuario DESC NULLS LAST, cod_cla_ent_adicio DESC NULLS LAST,
             cod_mot_acc_cli DESC NULLS LAST, cod_tip_acc_cli DESC NULLS LAST, cod_accion_usuario DESC NULLS LAST,
             tip_cer_accion DESC NULLS LAST, cod_mdo_ala_acc DESC NULLS LAST, cod_sociedad DESC NULLS LAST,
             des_comentario DESC NULLS LAST) AS rn
  FROM d)
SELECT cod_accion_cliente, cod_interac_cli, cod_entidad, cod_clave_entidad, cod_subtip_acc_cli, feh_fecha_alta,
       feh_fecha_modif, cod_usuario, cod_cla_ent_adicio, cod_mot_acc_cli, cod_tip_acc_cli, cod_accion_usuario,
       tip_cer_accion, cod_mdo_ala_acc, cod_sociedad, des_comentario, fec_carga
FROM r WHERE rn = 1
