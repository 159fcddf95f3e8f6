"""``DataFrame`` operators for cleaning, profiling, model fitting and comparison."""
