"""Models trained and applied with Spark to impute missing values in job postings."""
