"""Jobs: compositions of operators, each also runnable as ``run_*(spark, data_dir)``."""
