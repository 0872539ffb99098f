"""Operators that turn a table of documents into training data for language models.

Documents have an integer `doc_id` and a `text` column. Operators that add columns overwrite input
columns with the same names and pass all others through unchanged. Intermediate results are
checkpointed to `spark.checkpoint.dir`, so losing an executor only requires retrying its running tasks.
"""

from tallydock.session import register_pickle_by_value

register_pickle_by_value(__name__)
