"""The shop's batch jobs. Each is a function ``job(spark, source, ...)`` that returns a DataFrame.

Jobs that write tables also take ``target``, the warehouse location. If it is omitted, the job does a
dry run against a scratch warehouse.
"""
