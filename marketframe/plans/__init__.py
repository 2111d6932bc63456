"""End-to-end plans: the reports and the jobs that read inputs and write outputs."""
