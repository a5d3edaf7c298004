SELECT line, hour(t)::INT AS hour_of_day, count(*) AS legs, 3.6 * sum(metres) / sum(secs) AS speed_kmph,
       quantile_cont(3.6 * mps, 0.5) AS median_kmph, quantile_cont(3.6 * mps, 0.85) AS p85_kmph
FROM legs GROUP BY ALL
