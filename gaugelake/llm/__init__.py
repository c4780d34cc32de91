"""Operators that turn a corpus of documents into training data for language models.

``dedup`` finds exact duplicates, near-duplicates and repeated passages. ``screening`` checks
quality, toxicity and licenses. ``scoring`` provides language model scoring and language
identification. ``tokens`` tokenizes texts and packs them into sequences. ``queries`` runs each
operator on a directory of tables.

Unless its docstring says otherwise, an operator reads ``doc_id`` (an integer) and ``text``, and:

* returns one row per input row, so empty input gives no rows and duplicates give identical rows;
* treats null text as an empty string and passes a null ``doc_id`` through;
* processes each text in full, so memory usage scales with the longest text, not the corpus size;
* ignores other columns, regardless of name. Operators that filter documents return them unchanged.
"""
