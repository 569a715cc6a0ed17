"""End-to-end batch jobs that read a source and publish the results."""
