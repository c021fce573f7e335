"""Ready-made jobs: each reads a catalogue folder and runs one operator.

Every job is a function ``job(spark, base) -> DataFrame`` whose parameters
default to the business constants of the catalogue (quotas, budgets, report
dates).  Next to each job, a ``*_SQL`` constant states the same result in
plain SQL over views named after the tables; the tests run it in DuckDB to
check the Spark plan.
"""
