"""Jobs: each reads the input tables from a folder and returns a DataFrame.

Every job has the signature ``(spark, data_dir, **params)``.  Where a job's
result can be stated in SQL, the SQL sits beside it as a constant named
for what it computes; it reads the same tables as views under their names.
"""
