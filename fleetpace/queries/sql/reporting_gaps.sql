SELECT vehicle_number, prev_t AS gap_start, t AS gap_end, secs AS gap_s, metres AS moved_m,
       prev_line AS line_before, line AS line_after
FROM steps WHERE secs > 300 AND prev_t::DATE = t::DATE
