"""Operators for preparing language-model training data.

Each module holds one operator and the query that runs it over a folder of
tables. Python code that runs in tasks is shipped to the executors by value,
so a cluster needs no installed copy of this package.
"""

from strikeline.functions.shipping import ship_by_value

ship_by_value(__name__)
