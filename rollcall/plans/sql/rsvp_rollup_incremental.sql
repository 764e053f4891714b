SELECT * FROM twice_run_rollup
