"""Complete jobs over a folder of stored tables.

Each public function takes ``(spark, folder)`` - the folder that holds the
Parquet tables - and returns the job's result as a DataFrame.  Parameters of a
job (search words, filters, limits) are keyword arguments with the defaults a
typical run uses.
"""
