"""End-to-end plans and the jobs that run them over a data folder."""
