"""Text preprocessing for language model training: extract, filter, deduplicate, pack, shard.

Most operators take *documents*, a DataFrame with an integer ``doc_id`` column and a ``text``
column. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* extra columns are ignored, regardless of their names;
* empty input produces an empty result with the usual schema;
* results are independent of row order and partitioning.
"""
