"""Text preprocessing for LLM training: filtering, deduplication, tokenization and archives.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Most operators scan it more
than once, so pass a materialized table. All operators handle edge cases the same way:

- Null text is treated as an empty string, and stays null in outputs that include the text.
- Rows with the same `doc_id` and text count as one document, and each gets the same result.
- A row with a null `doc_id` is never compared with other rows, so it is never a duplicate.
- Other columns, regardless of name, are ignored or passed through unchanged.
- An empty corpus produces an empty result with the expected schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
