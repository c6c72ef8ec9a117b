SELECT * EXCLUDE (total_pit_time_s, min_stop_s, max_stop_s) FROM export_analysis_table
