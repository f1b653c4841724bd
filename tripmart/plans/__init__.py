"""Layer builders, the warehouse run and the jobs that read it."""
