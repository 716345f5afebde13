"""Writers: Parquet tables with load receipts, CSV reports, sparse JSON patches and workbook packets."""
