"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as empty, long texts are never truncated, and empty input produces empty output.
- Per-document operators return every row, including duplicates and rows with a null id.
- Cross-document operators deduplicate their input as `tables.deduplicate_by_id` does.
- Extra columns never affect the result. A column with the same name as an output column is overwritten.
"""
