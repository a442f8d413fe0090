"""DataFrame operators: DataFrame -> DataFrame building blocks used by the jobs."""
