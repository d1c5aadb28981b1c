"""Corpus preparation for language model training: labelling, scanning, deduplication and data mixing.

Every operator takes a DataFrame and the names of its input columns. Unless documented otherwise:

- Each input row is returned once, including duplicates, with the output columns added. These overwrite input
  columns of the same name, and all other columns pass through unchanged.
- Null text is treated as empty, and long text is never truncated.
- Empty input produces an empty DataFrame with the same columns.
- Offsets are zero-based and measured in code points. End offsets are exclusive.
"""
