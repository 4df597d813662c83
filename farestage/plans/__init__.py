"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads its inputs and returns a DataFrame.

Input tables are read from ``data_dir``. Jobs that persist output also take an ``output_dir`` and
write to named subdirectories of it. If it is omitted, they write to a scratch directory that exists
for the lifetime of the Spark application.
"""
