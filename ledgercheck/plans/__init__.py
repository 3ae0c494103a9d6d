"""Table jobs: validation, reports, profiles and rule effectiveness.

Every job is a ``DataFrame -> DataFrame`` function (or writes a table and
returns it read back) built only from DataFrame operations, so Catalyst
prunes columns, pushes filters into the scan and plans the shuffles.
"""
