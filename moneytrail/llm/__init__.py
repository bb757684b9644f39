"""Training corpus preparation: cleaning, deduplication, decontamination, mixing and sharding.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- All input rows and columns are preserved, and output columns are added. An input column with the same
  name as an output column is overwritten; all others are left unchanged, regardless of name.
- Null text is treated as an empty string. Text is processed in full, regardless of length.
- A null ``doc_id`` sorts last. Rows with the same ID but different text are distinct documents;
  rows with the same ID and text are treated as one document and get the same result.
- Empty input produces an empty result with the usual schema.

See each operator's docstring for additional behaviour.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
