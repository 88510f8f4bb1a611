-- Metrics and exact AUC per task and model, ranked by AUC within the task (ties share a rank, NULL last).
WITH c AS (
  SELECT tarea, modelo,
         count(*) FILTER (WHERE prediction IS NOT NULL AND label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE prediction IS NOT NULL AND label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE prediction IS NOT NULL AND label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE prediction IS NOT NULL AND label = 0 AND prediction = 0) AS tn
  FROM model_scores GROUP BY tarea, modelo),
r AS (
  SELECT *, CAST(tp + tn AS DOUBLE) / nullif(tp + fn + fp + tn, 0) AS accuracy,
         CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall, CAST(fp AS DOUBLE) / nullif(fp + tn, 0) AS fpr,
         CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision, CAST(tn AS DOUBLE) / nullif(tn + fp, 0) AS specificity
  FROM c),
s AS (
  SELECT tarea, modelo, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM model_scores WHERE score IS NOT NULL GROUP BY tarea, modelo, score),
cu AS (
  SELECT *, coalesce(sum(pos) OVER (PARTITION BY tarea, modelo ORDER BY score DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above,
         sum(pos) OVER (PARTITION BY tarea, modelo) AS p, sum(neg) OVER (PARTITION BY tarea, modelo) AS n
  FROM s),
a AS (
  SELECT tarea, modelo,
         CAST(sum(CAST(neg AS HUGEINT) * (2 * above + pos)) AS DOUBLE) / (2.0 * max(p) * max(n)) AS auc
  FROM cu WHERE p > 0 AND n > 0 GROUP BY tarea, modelo),
t AS (
  SELECT r.tarea, r.modelo, accuracy, 1.0 - accuracy AS error, recall, fpr, precision, specificity,
         2.0 * precision * recall / nullif(precision + recall, 0) AS f1, a.auc
  FROM r LEFT JOIN a ON a.tarea = r.tarea AND a.modelo = r.modelo)
SELECT *, CAST(rank() OVER (PARTITION BY tarea ORDER BY auc DESC NULLS LAST) AS INTEGER) AS rango FROM t
