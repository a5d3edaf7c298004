SELECT report_day, figure, series, 0 AS item_no,
       unnest(['n', 'q1', 'median', 'q3', 'whisker_lo', 'whisker_hi', 'n_outliers']) AS measure,
       unnest([n, q1, median, q3, whisker_lo, whisker_hi, n_outliers]) AS amount
FROM boxes
UNION ALL
SELECT report_day, 'report_speed_histograms', series, bin_no,
       unnest(['bin_lo', 'bin_hi', 'n']), unnest([bin_lo, bin_hi, n])
FROM bins
UNION ALL
SELECT report_day, 'report_top_lines', line, place, 'mean_dist_km', mean_dist_km FROM ranked_lines
