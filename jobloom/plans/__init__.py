"""End-to-end batch jobs that read and update a data folder."""
