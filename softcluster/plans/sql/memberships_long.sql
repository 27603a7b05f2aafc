WITH {{_parsed_lines}}, {{_text_run_scores}}
SELECT run_id, point_id, cluster_id, membership FROM scored
