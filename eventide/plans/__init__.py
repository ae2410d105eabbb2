"""Jobs over the event tables.  Each job takes (spark, data_dir) and returns a DataFrame."""
