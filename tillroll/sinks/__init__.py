"""Writers: Parquet results, tab-separated reports and comma-separated exports."""
