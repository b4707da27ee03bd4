"""Prepare text for language model training: cleaning, scoring, deduplication and mixing.

The operators take a DataFrame with a `text` column and, where rows are related to each other or
to labels, an integer `doc_id`. Unless documented otherwise, each operator

- treats null text as empty and never truncates long text;
- processes each input row independently, so duplicate rows produce duplicate results;
- returns empty output for empty input;
- passes other columns through, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
