WITH {{_parsed_lines}}
SELECT point_id, dataset_id, features FROM points
