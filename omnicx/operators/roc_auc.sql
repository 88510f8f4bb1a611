-- Exact AUC per task and model: share of (positive, negative) pairs ordered correctly, ties one half.
WITH s AS (
  SELECT tarea, modelo, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM model_scores WHERE score IS NOT NULL GROUP BY tarea, modelo, score),
c AS (
  SELECT *, coalesce(sum(pos) OVER (PARTITION BY tarea, modelo ORDER BY score DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above,
         sum(pos) OVER (PARTITION BY tarea, modelo) AS p, sum(neg) OVER (PARTITION BY tarea, modelo) AS n
  FROM s),
a AS (
  SELECT tarea, modelo,
         CAST(sum(CAST(neg AS HUGEINT) * (2 * above + pos)) AS DOUBLE) / (2.0 * max(p) * max(n)) AS auc
  FROM c WHERE p > 0 AND n > 0 GROUP BY tarea, modelo)
SELECT g.tarea, g.modelo, a.auc
FROM (SELECT DISTINCT tarea, modelo FROM model_scores) g LEFT JOIN a ON a.tarea = g.tarea AND a.modelo = g.modelo
