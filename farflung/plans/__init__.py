"""DataFrame layouts that bound the data per task: blocks, tiles, joins and checkpoints."""
