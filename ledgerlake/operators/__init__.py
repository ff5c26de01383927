"""Generic, storage-agnostic transformations that take and return DataFrames."""
