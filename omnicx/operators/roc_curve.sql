-- ROC points per task and model: for each distinct score, shares of positives and negatives scored at least as high.
WITH s AS (
  SELECT tarea, modelo, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM model_scores WHERE score IS NOT NULL GROUP BY tarea, modelo, score),
c AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY tarea, modelo) AS p, sum(neg) OVER (PARTITION BY tarea, modelo) AS n
  FROM s WINDOW w AS (PARTITION BY tarea, modelo ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT tarea, modelo, CAST(score AS DOUBLE) AS umbral, CAST(cum_neg AS DOUBLE) / n AS fpr, CAST(cum_pos AS DOUBLE) / p AS tpr
FROM c WHERE p > 0 AND n > 0
UNION ALL
SELECT DISTINCT tarea, modelo, CAST('Infinity' AS DOUBLE), 0.0, 0.0 FROM c WHERE p > 0 AND n > 0
