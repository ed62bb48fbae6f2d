"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator (DataFrame in, DataFrame out) and the job that
applies it to a table folder. Nothing else in the library imports this package.

Functions that run in Python workers are shipped by value, so workers need not
have the package installed. Lookup tables travel as Spark broadcasts, which a
worker process loads once and keeps between tasks.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
