WITH cells AS (
    SELECT column_name, v, ln(if(v > -1, 1 + v, NULL)) AS y FROM {{numeric_cells}}
    WHERE column_name IN ('total_commits', 'stars_received', 'pull_requests_merged', 'language_entropy',
                          'has_readme_pct', 'commit_trend_slope')
), bins AS (
    SELECT column_name, count(y) AS n, avg(y) AS mu, if(min(y) < max(y), stddev_samp(y), NULL) AS sigma,
           if(min(y) = max(y), 0.5, 0) AS padding, min(y) - padding AS lo, max(y) + padding AS hi,
           unnest(range(55))::INT AS bin_no
    FROM cells GROUP BY column_name HAVING n > 0
), edges AS (
    SELECT *, (hi - lo) / 55 AS width, lo + bin_no * width AS bin_low,
           if(bin_no = 54, hi, lo + (bin_no + 1) * width) AS bin_high,
           n * width * exp(-pow(((bin_low + bin_high) / 2 - mu) / sigma, 2) / 2) / (sigma * sqrt(2 * pi()))
               AS n_expected
    FROM bins
)
SELECT column_name, bin_no, bin_low, bin_high,
       count(*) FILTER (y >= bin_low AND (bin_no = 54 OR y < bin_high)) AS n_values, n_expected,
       count(*) FILTER (v <= -1) AS n_invalid
FROM edges JOIN cells USING (column_name)
GROUP BY ALL
