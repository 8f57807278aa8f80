"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. These rules apply to every operator,
in addition to those in its own docstring:

- Null text is treated as empty. Text is never truncated, regardless of length.
- A null or duplicate ``doc_id`` is passed through; it never drops or duplicates rows.
- Empty input produces an empty result with the usual schema.
- Other columns never affect a result. Columns added by an operator overwrite input columns of the
  same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
