"""DataFrame operators.  Each takes and returns DataFrames and runs as one
distributed Spark plan; none collects data on the driver."""
