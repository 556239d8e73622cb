SELECT * EXCLUDE (running_filled), running_approved / running_total AS share FROM running_chart
