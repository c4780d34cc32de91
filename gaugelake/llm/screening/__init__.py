"""Document filters for quality, toxicity and license."""
