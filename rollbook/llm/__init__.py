"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, null text is treated as empty, rows with the same ``doc_id`` represent one
document, and empty input produces empty output. Other columns may have any name; a column added
by an operator overwrites any input column of the same name.
"""

from rollbook.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
