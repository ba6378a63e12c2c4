"""The batch jobs, declared as DataFrame plans.

Each package has a `jobs` module with the entry points, which take a session and a feed folder, and modules
with the transformations behind them, which take a `Warehouse` or DataFrames. A `.sql` file beside them states
a job's result in plain SQL; the tests compare the two.
"""
