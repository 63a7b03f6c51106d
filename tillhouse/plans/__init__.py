"""The shop's batch jobs and reports, with one package per domain.

Each job is a function named with a verb that takes DataFrames and output locations. It has a
companion ``(spark, data_dir)`` entry point, named after the result, that runs the job on a
directory of the standard tables and writes only to scratch space.
"""
