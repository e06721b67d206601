"""Spark jobs that prepare a corpus of documents for training a language model.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- a row with a null id is identified by its text, and sorts before all rows with a non-negative id;
- duplicate rows count once when fitting on the corpus, and each duplicate gets the same result;
- empty input produces an empty result;
- other columns are never read, and any that share a name with an output column are overwritten.
"""
