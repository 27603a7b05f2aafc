WITH {{_parsed_lines}},
loads AS (
  SELECT file_path, any_value(dataset_id) AS dataset_id, count(*)::BIGINT AS n_rows,
    count(DISTINCT line_no)::BIGINT AS n_lines, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM point_lines GROUP BY file_path
),
bad AS (
  SELECT file_path, count(DISTINCT line_no)::BIGINT AS n_bad FROM classified WHERE reason IS NOT NULL GROUP BY file_path
)
SELECT l.file_path, l.dataset_id, l.n_rows, l.n_lines, (l.n_rows - l.n_lines)::BIGINT AS n_reloaded,
  coalesce(b.n_bad, 0)::BIGINT AS n_bad, l.first_loaded_at, l.last_loaded_at
FROM loads l LEFT JOIN bad b USING (file_path)
