SELECT * EXCLUDE (layout) FROM $standing_reports WHERE layout = 1
