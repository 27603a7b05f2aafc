WITH {{_parsed_lines}},
exploded AS (
  SELECT line_id, dataset_id, unnest(range(len(tokens))) AS i, tokens, vals FROM classified WHERE NOT valid
)
SELECT line_id, dataset_id, i::INTEGER AS position, tokens[i + 1] AS token
FROM exploded WHERE vals[i + 1] IS NULL
