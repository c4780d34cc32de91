"""Document scoring models trained on the corpus."""
