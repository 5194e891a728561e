"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function of DataFrames with its own
parameters, plus a job ``f(spark, data_dir) -> DataFrame`` that applies it to
a landed table. Nothing else in the library imports this package.
"""

from voltaic.session import ship_code

ship_code()
