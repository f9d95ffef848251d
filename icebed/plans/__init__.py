"""Ready-to-run jobs.  Each takes a SparkSession and the folder holding the
tables and returns the job's result as a DataFrame; jobs that also write files
put them under the session's shared checkpoint folder."""
