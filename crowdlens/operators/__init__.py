"""DataFrame-to-DataFrame operators: the work of each job, free of I/O."""
