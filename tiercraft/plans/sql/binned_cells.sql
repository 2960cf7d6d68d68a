-- Histograms per column and tier of the enclosing statement's "charted" values.
WITH cells AS (
    SELECT * FROM charted WHERE tier IN (0, 1, 2) AND v IS NOT NULL
), bins AS (
    SELECT column_name, tier, n_bins, avg(v) AS group_mean, if(min(v) = max(v), 0.5, 0) AS padding,
           min(v) - padding AS lo, max(v) + padding AS hi, unnest(range(n_bins))::INT AS bin_no
    FROM cells GROUP BY column_name, tier, n_bins
), edges AS (
    SELECT *, bin_no = n_bins - 1 AS is_last, lo + bin_no * ((hi - lo) / n_bins) AS bin_low,
           if(is_last, hi, lo + (bin_no + 1) * ((hi - lo) / n_bins)) AS bin_high
    FROM bins
)
SELECT column_name, tier AS developer_tier, bin_no, bin_low, bin_high,
       count(*) FILTER (v >= bin_low AND (is_last OR v < bin_high)) AS n_values, group_mean
FROM edges JOIN cells USING (column_name, tier)
GROUP BY ALL
