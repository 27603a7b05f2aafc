-- Given-init point-line runs that pass validation, every point against every
-- initial center: distance, shifted distance and fuzzy membership.
runs AS (
  SELECT run_id, dataset_id, k, fuzzifier AS m, max_iter,
    coalesce(tol, 0.7::DOUBLE * 0.7::DOUBLE) AS tol, coalesce(smoothing, 0.001::DOUBLE) AS smoothing
  FROM fit_runs WHERE source = 'point_lines' AND init = 'given'
),
centers AS (
  SELECT DISTINCT run_id, cluster_id, center FROM initial_centers
),
npts AS (
  SELECT dataset_id, count(*) AS n FROM points GROUP BY dataset_id
),
valid_runs AS (
  SELECT r.* FROM runs r JOIN ds USING (dataset_id) JOIN npts USING (dataset_id)
  WHERE r.k >= 1 AND r.m > 1 AND r.max_iter >= 0 AND r.tol >= 0 AND r.smoothing > 0 AND npts.n > 0
    AND (SELECT count(*) FROM centers c WHERE c.run_id = r.run_id) = r.k
    AND (SELECT count(*) FROM centers c WHERE c.run_id = r.run_id AND c.cluster_id BETWEEN 0 AND r.k - 1
         AND len(c.center) = ds.declared_dim) = r.k
),
pc AS (
  SELECT r.run_id, p.point_id, c.cluster_id, p.features, c.center, r.m, r.smoothing, r.tol, r.k,
    sqrt(list_sum(list_transform(range(len(p.features)),
      lambda i: (p.features[i + 1] - c.center[i + 1]) * (p.features[i + 1] - c.center[i + 1])))) AS distance
  FROM valid_runs r JOIN points p USING (dataset_id) JOIN centers c ON c.run_id = r.run_id
),
shifted AS (
  SELECT *, distance + smoothing AS d FROM pc
),
ratios AS (
  SELECT *, pow(min(d) OVER (PARTITION BY run_id, point_id) / d, 2.0 / (m - 1.0)) AS ratio FROM shifted
),
scored AS (
  SELECT *, ratio / sum(ratio) OVER (PARTITION BY run_id, point_id) AS membership FROM ratios
),
sums AS (
  SELECT run_id, cluster_id, sum(pow(membership, m)) AS weight_sum FROM scored GROUP BY run_id, cluster_id
),
coord_sums AS (
  SELECT run_id, cluster_id, i, sum(pow(membership, m) * features[i + 1]) AS s
  FROM (SELECT *, unnest(range(len(features))) AS i FROM scored)
  GROUP BY run_id, cluster_id, i
),
vector_sums AS (
  SELECT s.run_id, s.cluster_id, list(c.s ORDER BY c.i) AS vector_sum, any_value(s.weight_sum) AS weight_sum
  FROM sums s JOIN coord_sums c USING (run_id, cluster_id)
  GROUP BY s.run_id, s.cluster_id
),
candidates AS (
  SELECT v.run_id, v.cluster_id, v.vector_sum, v.weight_sum, c.center, r.tol,
    CASE WHEN v.weight_sum > 0 THEN list_transform(v.vector_sum, lambda x: x / v.weight_sum) END AS candidate
  FROM vector_sums v JOIN centers c USING (run_id, cluster_id) JOIN valid_runs r USING (run_id)
),
moves AS (
  SELECT *, sqrt(list_sum(list_transform(range(len(center)),
      lambda i: (candidate[i + 1] - center[i + 1]) * (candidate[i + 1] - center[i + 1])))) AS shift
  FROM candidates
)
