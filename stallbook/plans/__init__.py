"""Plans expose each job and report as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` is a directory of landed inputs and is never modified. A plan that runs a job uses a new warehouse
under the session's checkpoint directory and returns what the job wrote there, so it also serves as a dry run.

The `*_SQL` constant after a plan is the equivalent DuckDB reference query, over views named after the inputs.
The tests compare the two results.
"""
