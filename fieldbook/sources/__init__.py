"""Readers: Parquet tables under a root folder, landed JSON catalog pages, CSV, form responses, workbook files and paged remote tables."""
