select payload, mid, ts, min(seq) as seq from valid_logs group by all
