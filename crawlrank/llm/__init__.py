"""Preparing text corpora for language-model training.

Quality rules, duplicate removal, decontamination, scoring models, chat
formatting and source mixing over a table of documents.  Each module holds one
operator; ``jobs`` applies them to the tables of a catalog folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
