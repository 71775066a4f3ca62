"""Ready-made jobs over a folder of input tables, writing jobs, and reference SQL for the exact jobs."""
