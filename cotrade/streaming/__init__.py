"""Incremental versions of the jobs: Structured Streaming over folders where landed files
arrive, and partition-wise merges into current-state tables.

Every job keeps its progress in a checkpoint folder and writes its outputs so that a
micro-batch or a load that is run again replaces what it wrote before instead of adding
to it; a restart after a stop therefore neither loses nor duplicates rows."""
