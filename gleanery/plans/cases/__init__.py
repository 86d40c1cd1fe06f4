"""Legal case pipelines: extract fields from court documents and payments from bank ledgers and receipts."""
