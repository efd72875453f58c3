"""Jobs of ``(spark, root)``: each reads the staged tables of the data folder ``root`` and
returns the lazy result of one operator.  Where a result can be stated in plain SQL, the
module also holds that statement (DuckDB dialect, over the input tables as views of the same
names) as a constant named for what it computes; the tests compare the job with it."""
