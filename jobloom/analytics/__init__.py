"""Reports on the job market and on the data collection process."""
