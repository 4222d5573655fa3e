SELECT run_id, epoch, phase, step, loss,
       count(*) OVER so_far AS n_steps, avg(loss) OVER so_far AS running_loss
FROM steps
WINDOW so_far AS (PARTITION BY run_id, epoch, phase ORDER BY step)
