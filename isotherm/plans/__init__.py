"""Job entry points: functions that take ``(spark, input_dir)``, read the input tables and return a DataFrame.

Jobs that also write tables or reports take an ``output_dir`` and write to a subdirectory named after
the job. For all other jobs, the caller writes the result. The files in ``sql/`` are plain SQL reference
implementations, and the tests compare each job's output against its reference query.
"""
