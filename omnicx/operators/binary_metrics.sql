-- Cell counts and the derived ratios per task and model; a zero denominator gives NULL.
WITH c AS (
  SELECT tarea, modelo,
         CAST(count(*) FILTER (WHERE prediction IS NOT NULL AND label = 1 AND prediction = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE prediction IS NOT NULL AND label = 1 AND prediction = 0) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE prediction IS NOT NULL AND label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE prediction IS NOT NULL AND label = 0 AND prediction = 0) AS BIGINT) AS tn
  FROM model_scores GROUP BY tarea, modelo),
r AS (
  SELECT *, CAST(tp + tn AS DOUBLE) / nullif(tp + fn + fp + tn, 0) AS accuracy,
         CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall,
         CAST(fp AS DOUBLE) / nullif(fp + tn, 0) AS fpr,
         CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision,
         CAST(tn AS DOUBLE) / nullif(tn + fp, 0) AS specificity
  FROM c)
SELECT tarea, modelo, tp, fn, fp, tn, accuracy, 1.0 - accuracy AS error, recall, fpr, precision, specificity,
       2.0 * precision * recall / nullif(precision + recall, 0) AS f1
FROM r
