"""Entry points for running each job and report against a directory of raw tables.

Every plan takes `(spark, data_dir)`, runs in its own sandbox and returns its result. Where the result
can be expressed in SQL, a DuckDB reference query accompanies the plan, and the tests compare the two.
"""
