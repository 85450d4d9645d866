"""Jobs that read, compute and write: the hourly rollup job, its sinks and the
run-history driven jobs built on them."""
