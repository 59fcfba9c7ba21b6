"""Writers: the sorted report CSV, bulk-index documents and Parquet tables."""
