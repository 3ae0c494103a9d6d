"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; :mod:`.jobs` applies them to
the tables of a folder. Nothing else in the package imports this subpackage.
"""

from ..session import ship_code_with_tasks

ship_code_with_tasks()
