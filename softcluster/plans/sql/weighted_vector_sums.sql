WITH {{_parsed_lines}}, {{_text_run_scores}}
SELECT run_id, cluster_id, vector_sum, weight_sum FROM vector_sums
