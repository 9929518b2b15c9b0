"""Ready-made jobs over a folder of tables.

Every job takes the session and the folder holding the input tables (``<name>.parquet``)
and returns a DataFrame; jobs that write take their output locations as arguments and
default to a fresh folder under the session's checkpoint directory.
"""
