"""Sales and web-shop reporting on PySpark.

The code is organized as DataFrame transformations, kept separate from I/O.
Each package's ``queries`` module composes them into built-in jobs that take ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
