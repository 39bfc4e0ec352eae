(SELECT s.review_score, s.n, s.mn AS min, s.q1, s.median, s.q3, s.mx AS max,
        min(x.len) FILTER (WHERE x.len >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_low,
        max(x.len) FILTER (WHERE x.len <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_high,
        count(*) FILTER (WHERE x.len < s.q1 - 1.5 * (s.q3 - s.q1) OR x.len > s.q3 + 1.5 * (s.q3 - s.q1)) AS outliers
 FROM (SELECT review_score, count(len) AS n, CAST(min(len) AS DOUBLE) AS mn,
              quantile_cont(len, 0.25) AS q1, quantile_cont(len, 0.5) AS median,
              quantile_cont(len, 0.75) AS q3, CAST(max(len) AS DOUBLE) AS mx
       FROM box_input GROUP BY review_score) AS s
 JOIN box_input AS x ON x.review_score = s.review_score
 GROUP BY s.review_score, s.n, s.mn, s.q1, s.median, s.q3, s.mx)
