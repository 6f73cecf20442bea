"""Operators that turn a raw text corpus into training data for language models.

Inputs are DataFrames with an integer ``doc_id`` and a ``text`` column. Row-wise operators add
columns to every row. Operators that compare documents first apply
:func:`perkmart.llm.corpus.deduplicate_by_key`. Added columns replace input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
