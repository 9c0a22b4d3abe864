"""Query entry points, each taking (spark, data_dir) and returning a DataFrame.

No existing lake is required: any tables are written to a scratch lake in the session's shared
directory. See ``flightlake.sources.inputs.DataFolder`` for the contents of ``data_dir``. Queries
expressible in SQL have independent reference implementations in ``sql/``, and the tests compare
the results.
"""
