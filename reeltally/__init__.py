"""PySpark jobs for movie catalogs and review logs.

- ``functions``: column expressions for fields, titles and ratings.
- ``sources``: text directories, Parquet tables, stored tables and scratch space.
- ``operators``: DataFrame transformations such as parsing, aggregation, ordering and skew-resistant joins.
- ``analytics`` and ``models``: analyses and models built on DataFrames.
- ``plans`` and ``streaming``: jobs that read and write files.
- ``queries``: all of the above as functions that take a session and a warehouse directory.
"""

__version__ = "0.1.0"
