"""Job entry points: each reads its input tables from a folder and returns
the result DataFrame, publishing side outputs where the job has any."""
