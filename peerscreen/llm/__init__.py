"""Jobs that prepare text corpora for training language models.

Each module holds one operator that takes DataFrames and returns DataFrames;
``jobs`` applies them to the tables of a folder.  Functions that run in Python
workers travel by value, so executors need no installed copy of the package.
"""

from peerscreen.session import ship_module_by_value

ship_module_by_value(__name__)
