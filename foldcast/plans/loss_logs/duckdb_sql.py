"""DuckDB SQL reference implementation of the early stopping query, used by the tests."""

BEST_ITERATION = """
WITH logged AS (
    SELECT DISTINCT run_id, task, iter, valid_loss FROM loss_logs WHERE NOT isnan(valid_loss)),
lowest AS (
    SELECT *, min(valid_loss) OVER (PARTITION BY run_id, task ORDER BY iter) AS best_loss
    FROM logged),
running AS (
    SELECT *, min(iter) OVER (PARTITION BY run_id, task, best_loss) AS best_iter,
           iter - best_iter >= if(task = 'flats', 200, 150) AS stops
    FROM lowest),
final_rows AS (
    SELECT * FROM running
    QUALIFY row_number() OVER (
        PARTITION BY run_id, task ORDER BY stops DESC, if(stops, iter, -iter)) = 1)
SELECT run_id, task, best_iter, best_loss, best_iter + 1 AS n_trees,
       CASE WHEN stops THEN iter END AS stop_iter
FROM (SELECT DISTINCT run_id, task FROM loss_logs) LEFT JOIN final_rows USING (run_id, task)
"""
