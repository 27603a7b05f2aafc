-- Membership vector (ordered by cluster id) and nearest initial center of
-- every point of every valid given-init point-line run.
WITH {{_parsed_lines}}, {{_text_run_scores}}
SELECT run_id, point_id,
  CAST(list(cluster_id ORDER BY distance, cluster_id)[1] AS INTEGER) AS label,
  list(membership ORDER BY cluster_id) AS membership
FROM scored
GROUP BY run_id, point_id
