"""Preparation of language-model training data: cleaning, labelling, mixing and formatting documents.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of these modules run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
