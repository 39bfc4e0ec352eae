WITH box_input AS (SELECT review_score, CAST(length(message) AS DOUBLE) AS len FROM {review_base})
SELECT review_score, n, min, q1, median, q3, max, CAST(whisker_low AS DOUBLE) AS whisker_low,
       CAST(whisker_high AS DOUBLE) AS whisker_high, outliers
FROM {box}
