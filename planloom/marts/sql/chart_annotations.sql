SELECT * EXCLUDE (running_approved), running_filled / running_total AS share FROM running_chart
