"""Operators for preparing large text corpora as training data.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions;
``queries`` applies them to the tables of a data folder. Functions that run
inside Python tasks are pickled by value, so executors need the third-party
libraries but no copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
