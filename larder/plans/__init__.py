"""Silver models, gold marts and reports as DataFrame functions.

Each module pairs pure functions (DataFrames in, DataFrame out) with
``run_<name>(spark, source_dir)`` entry points that read the raw exports and
return the result without collecting it.
"""
