"""Complete jobs: read the input tables from a data folder, run the operators,
write what the job promises, and return the result as a DataFrame.

Every job takes ``(spark, data_dir, ...)``; optional parameters carry the
reference time and the output folders.
"""
