"""Text corpus preparation for language model training: filtering, deduplication, decontamination and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as an empty string. Text is never truncated on read. Empty input produces empty output.
- Extra columns pass through, unless an output column of the same name overwrites them.
- Row-level operators return every input row, including duplicates.
- Cross-document operators first deduplicate by ``doc_id``, as described in
  :func:`tillhouse.llm.corpus.deduplicate_documents`. Rows with a null id are excluded from comparisons.

Python functions that run on executors are pickled by value, so this package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
