SELECT mart_name, n_rows, true AS is_identical FROM build_marts
