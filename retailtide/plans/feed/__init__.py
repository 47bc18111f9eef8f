"""Reading, casting, cleaning and auditing the raw feed."""
