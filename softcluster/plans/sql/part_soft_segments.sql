-- Five fuzzy c-means passes (m = 2, tol = 0.7*0.7, smoothing 0.001) over the parts
-- catalog by (size, price), seeded by the five lowest keys.  A pass that moves no
-- center leaves a fixed point, so the unrolled passes give the final centers.
WITH pts AS (
  SELECT p_partkey AS id, coalesce(p_size::DOUBLE, 0.0) AS x, coalesce(p_retailprice::DOUBLE, 0.0) AS y FROM part
),
c0 AS MATERIALIZED (
  SELECT (row_number() OVER (ORDER BY id) - 1)::INTEGER AS cluster_id, x AS cx, y AS cy
  FROM pts ORDER BY id LIMIT 5
),
s0 AS (
  SELECT p.id, p.x, p.y, c.cluster_id, sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) + 0.001 AS d
  FROM pts p CROSS JOIN c0 c
),
u0 AS (
  SELECT *, ratio / sum(ratio) OVER (PARTITION BY id) AS u
  FROM (SELECT *, pow(min(d) OVER (PARTITION BY id) / d, 2.0) AS ratio FROM s0)
),
a0 AS (
  SELECT cluster_id, sum(u * u) AS w, sum(u * u * x) AS sx, sum(u * u * y) AS sy FROM u0 GROUP BY cluster_id
),
c1 AS MATERIALIZED (
  SELECT c.cluster_id,
    CASE WHEN a.w > 0 AND sqrt((a.sx / a.w - c.cx) * (a.sx / a.w - c.cx) + (a.sy / a.w - c.cy) * (a.sy / a.w - c.cy)) > 0.7::DOUBLE * 0.7::DOUBLE
         THEN a.sx / a.w ELSE c.cx END AS cx,
    CASE WHEN a.w > 0 AND sqrt((a.sx / a.w - c.cx) * (a.sx / a.w - c.cx) + (a.sy / a.w - c.cy) * (a.sy / a.w - c.cy)) > 0.7::DOUBLE * 0.7::DOUBLE
         THEN a.sy / a.w ELSE c.cy END AS cy
  FROM c0 c JOIN a0 a USING (cluster_id)
),
s1 AS (
  SELECT p.id, p.x, p.y, c.cluster_id, sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) + 0.001 AS d
  FROM pts p CROSS JOIN c1 c
),
u1 AS (
  SELECT *, ratio / sum(ratio) OVER (PARTITION BY id) AS u
  FROM (SELECT *, pow(min(d) OVER (PARTITION BY id) / d, 2.0) AS ratio FROM s1)
),
a1 AS (
  SELECT cluster_id, sum(u * u) AS w, sum(u * u * x) AS sx, sum(u * u * y) AS sy FROM u1 GROUP BY cluster_id
),
c2 AS MATERIALIZED (
  SELECT c.cluster_id,
    CASE WHEN a.w > 0 AND sqrt((a.sx / a.w - c.cx) * (a.sx / a.w - c.cx) + (a.sy / a.w - c.cy) * (a.sy / a.w - c.cy)) > 0.7::DOUBLE * 0.7::DOUBLE
         THEN a.sx / a.w ELSE c.cx END AS cx,
    CASE WHEN a.w > 0 AND sqrt((a.sx / a.w - c.cx) * (a.sx / a.w - c.cx) + (a.sy / a.w - c.cy) * (a.sy / a.w - c.cy)) > 0.7::DOUBLE * 0.7::DOUBLE
         THEN a.sy / a.w ELSE c.cy END AS cy
  FROM c1 c JOIN a1 a USING (cluster_id)
),
s2 AS (
  SELECT p.id, p.x, p.y, c.cluster_id, sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) + 0.001 AS d
  FROM pts p CROSS JOIN c2 c
),
u2 AS (
  SELECT *, ratio / sum(ratio) OVER (PARTITION BY id) AS u
  FROM (SELECT *, pow(min(d) OVER (PARTITION BY id) / d, 2.0) AS ratio FROM s2)
),
a2 AS (
  SELECT cluster_id, sum(u * u) AS w, sum(u * u * x) AS sx, sum(u * u * y) AS sy FROM u2 GROUP BY cluster_id
),
c3 AS MATERIALIZED (
  SELECT c.cluster_id,
    CASE WHEN a.w > 0 AND sqrt((a.sx / a.w - c.cx) * (a.sx / a.w - c.cx) + (a.sy / a.w - c.cy) * (a.sy / a.w - c.cy)) > 0.7::DOUBLE * 0.7::DOUBLE
         THEN a.sx / a.w ELSE c.cx END AS cx,
    CASE WHEN a.w > 0 AND sqrt((a.sx / a.w - c.cx) * (a.sx / a.w - c.cx) + (a.sy / a.w - c.cy) * (a.sy / a.w - c.cy)) > 0.7::DOUBLE * 0.7::DOUBLE
         THEN a.sy / a.w ELSE c.cy END AS cy
  FROM c2 c JOIN a2 a USING (cluster_id)
),
s3 AS (
  SELECT p.id, p.x, p.y, c.cluster_id, sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) + 0.001 AS d
  FROM pts p CROSS JOIN c3 c
),
u3 AS (
  SELECT *, ratio / sum(ratio) OVER (PARTITION BY id) AS u
  FROM (SELECT *, pow(min(d) OVER (PARTITION BY id) / d, 2.0) AS ratio FROM s3)
),
a3 AS (
  SELECT cluster_id, sum(u * u) AS w, sum(u * u * x) AS sx, sum(u * u * y) AS sy FROM u3 GROUP BY cluster_id
),
c4 AS MATERIALIZED (
  SELECT c.cluster_id,
    CASE WHEN a.w > 0 AND sqrt((a.sx / a.w - c.cx) * (a.sx / a.w - c.cx) + (a.sy / a.w - c.cy) * (a.sy / a.w - c.cy)) > 0.7::DOUBLE * 0.7::DOUBLE
         THEN a.sx / a.w ELSE c.cx END AS cx,
    CASE WHEN a.w > 0 AND sqrt((a.sx / a.w - c.cx) * (a.sx / a.w - c.cx) + (a.sy / a.w - c.cy) * (a.sy / a.w - c.cy)) > 0.7::DOUBLE * 0.7::DOUBLE
         THEN a.sy / a.w ELSE c.cy END AS cy
  FROM c3 c JOIN a3 a USING (cluster_id)
),
s4 AS (
  SELECT p.id, p.x, p.y, c.cluster_id, sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) + 0.001 AS d
  FROM pts p CROSS JOIN c4 c
),
u4 AS (
  SELECT *, ratio / sum(ratio) OVER (PARTITION BY id) AS u
  FROM (SELECT *, pow(min(d) OVER (PARTITION BY id) / d, 2.0) AS ratio FROM s4)
),
a4 AS (
  SELECT cluster_id, sum(u * u) AS w, sum(u * u * x) AS sx, sum(u * u * y) AS sy FROM u4 GROUP BY cluster_id
),
c5 AS MATERIALIZED (
  SELECT c.cluster_id,
    CASE WHEN a.w > 0 AND sqrt((a.sx / a.w - c.cx) * (a.sx / a.w - c.cx) + (a.sy / a.w - c.cy) * (a.sy / a.w - c.cy)) > 0.7::DOUBLE * 0.7::DOUBLE
         THEN a.sx / a.w ELSE c.cx END AS cx,
    CASE WHEN a.w > 0 AND sqrt((a.sx / a.w - c.cx) * (a.sx / a.w - c.cx) + (a.sy / a.w - c.cy) * (a.sy / a.w - c.cy)) > 0.7::DOUBLE * 0.7::DOUBLE
         THEN a.sy / a.w ELSE c.cy END AS cy
  FROM c4 c JOIN a4 a USING (cluster_id)
),
labels AS (
  SELECT p.id, c.cluster_id FROM pts p CROSS JOIN c5 c
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy), c.cluster_id) = 1
)
SELECT c.cluster_id, c.cx AS center_size, c.cy AS center_price, coalesce(n.n, 0)::BIGINT AS n_points
FROM c5 c LEFT JOIN (SELECT cluster_id, count(*) AS n FROM labels GROUP BY cluster_id) n USING (cluster_id)
