"""Corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Operators read ``doc_id``, ``text`` and, for mixing, ``source``. Other columns never affect processing,
regardless of their names. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with the same ``doc_id`` and text are one document, and each row receives that document's result;
- rows with the same ``doc_id`` but different text are distinct documents, in an arbitrary but deterministic order;
- documents with a null ``doc_id`` sort last;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
