"""Preparing a text corpus for language-model training, as Spark jobs.

    near_duplicates.py    documents that share most of their word shingles
    repeated_passages.py  paragraphs that recur across documents
    mixing.py             how often to take each document so that sources meet target weights
    vector_duplicates.py  embeddings that point almost the same way
    packing.py            documents packed into training sequences of fixed length
    personal_data.py      e-mail addresses, phone, card and network numbers
    chat_format.py        conversations rendered from every speaker's perspective
    secrets.py            credentials, told apart from widely copied examples
    exact_duplicates.py   identical texts
    language_id.py        the language of each text
    periodic_runs.py      word sequences that repeat back to back within a text
    nearest_vectors.py    the nearest embeddings of many queries
    hard_negatives.py     rows of other labels that score nearly as high as an anchor's own
    jobs.py               each of these over a folder of tables

Operators take and return DataFrames keyed by a document's id, so extra columns of the input never
clash with theirs. Intermediate tables go to the shared folder named by ``spark.checkpoint.dir``.
"""
