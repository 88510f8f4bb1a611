-- Four (label, prediction) cells per task and model, rows with NULL prediction ignored, empty cells 0.
WITH g AS (SELECT DISTINCT tarea, modelo FROM model_scores),
cells(label, prediction) AS (VALUES (0.0::DOUBLE, 0.0::DOUBLE), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)),
c AS (SELECT tarea, modelo, label, prediction, count(*) AS n FROM model_scores
      WHERE prediction IS NOT NULL GROUP BY ALL)
SELECT g.tarea, g.modelo, cells.label, cells.prediction, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g, cells
LEFT JOIN c ON c.tarea = g.tarea AND c.modelo = g.modelo AND c.label = cells.label AND c.prediction = cells.prediction
