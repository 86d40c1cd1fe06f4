"""Property ad pipelines: listing cleanup, rental yields and spreadsheet exports."""
