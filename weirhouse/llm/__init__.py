"""Text corpus preparation for LLM training: extraction, filtering, deduplication, mixing and tokenization.

Unless documented otherwise, each operator returns one row per input row, with its output columns added.
Output columns overwrite input columns of the same name. All other columns are preserved, regardless of name.
"""
