select * from valid_logs where not has_start
