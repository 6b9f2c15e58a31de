"""Where tables land: versioned Parquet tables with an atomic current pointer, and ledgers."""
