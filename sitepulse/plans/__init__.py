"""Each report and job as a function (spark, tables folder) -> DataFrame."""
