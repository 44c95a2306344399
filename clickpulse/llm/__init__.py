"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames and the query that applies it to
the tables of a deployment folder.  The code that runs inside tasks is pickled
by value, so executors do not need this package installed.
"""

from clickpulse.functions.worker import ship_by_value

ship_by_value(__name__)
