"""Text preprocessing for language model training: filtering, deduplication, mixing, scoring and tokenisation.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- each row is a separate document, even if its ``doc_id`` is null or duplicated;
- other columns are never read, and are overwritten if they share a name with an output column;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
