SELECT run_id, epoch, step, logged_at,
       count(*) FILTER (isnan(loss)) OVER so_far = 1 AS is_first,
       last_value(CASE WHEN isfinite(loss) THEN loss END IGNORE NULLS) OVER so_far
           AS last_finite_loss
FROM steps
WHERE phase = 'train'
WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch, step)
QUALIFY isnan(loss)
