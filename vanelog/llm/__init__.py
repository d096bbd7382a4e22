"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

- Document filtering: ``language``, ``quality``, ``urls``, ``secret_scan``.
- Similarity search and near-duplicate detection: ``jaccard``, ``fingerprints``, ``neighbours``.
- Data mixing and tokenization: ``mixing``, ``token_counts``, ``bpe``.
- ``queries`` runs each of these over a directory of Parquet tables.

Most operators add columns to their input. They process duplicate rows independently, return empty output for empty
input, and pass other columns through. An existing column with the same name as an added column is replaced.
"""
