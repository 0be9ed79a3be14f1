"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follows the same contract:

- Null text is treated as an empty string. Text is never truncated.
- Other columns are ignored, regardless of their names.
- Every row gets a result, even if its ``doc_id`` is null or duplicated. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
