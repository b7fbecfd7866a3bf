"""Reports and jobs. Each plan is a function of DataFrames; each ``*_job`` reads
the feeds of a tables folder and runs the plan (writing jobs also take care of
their warehouse tables)."""
