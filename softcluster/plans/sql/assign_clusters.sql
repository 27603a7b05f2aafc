WITH {{_parsed_lines}}, {{_text_run_scores}}
SELECT run_id, point_id, cluster_id, distance FROM scored
QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY distance, cluster_id) = 1
