"""Writers of the extract: Parquet partitions by year and spreadsheet
workbooks by year."""
