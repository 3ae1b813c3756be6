"""Jobs: named reports over a warehouse folder, and the load pipeline with its tables."""
