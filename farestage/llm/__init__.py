"""Training corpus preparation: filtering, deduplication, decontamination and sequence packing.

Operators take and return DataFrames; :mod:`farestage.llm.jobs` applies them to a data directory.
They read only the columns they specify, so extra columns never affect them, regardless of name.
"""
