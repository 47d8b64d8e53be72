"""Text preprocessing for language-model training: filtering, scrubbing, scoring and tokenization.

Operators take and return DataFrames. Unless documented otherwise, each returns one row per input
row, including duplicates, treats null text as empty, and passes other columns through. An output
column replaces any input column of the same name.
"""
