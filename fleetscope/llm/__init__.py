"""Text corpus preprocessing for language-model training: filter, deduplicate, tokenize and pack.

The operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless
of name. Null text is treated as empty, and empty input produces empty output. Unless an operator
states otherwise, each row is a separate document, even if its id is null or duplicated.
"""

from pyspark import cloudpickle

import fleetscope

# Serialize the library's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(fleetscope)
