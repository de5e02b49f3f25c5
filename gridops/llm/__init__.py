"""Text corpus preparation for language model training: filtering, deduplication, tokenization and storage.

Operators take a DataFrame with a `text` column, plus a `doc_id` where documents must be identified.
Unless an operator documents otherwise, null text is treated as empty, every input row (including
duplicates) produces one output row, and empty input produces an empty result. Other columns pass
through, but are overwritten if they share a name with an output column.
"""

from gridops.session import register_pickle_by_value

register_pickle_by_value(__name__)
