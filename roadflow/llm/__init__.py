"""Operators that prepare text for language-model training.

Each module holds one operator.  An operator takes a DataFrame, reads only the
columns named in its arguments and returns only the columns it documents, so
further columns of the input, whatever their names, never get in its way.

* ``byte_bpe``        byte-pair encoding to ids and back
* ``chat``            budgeted chat windows with a loss mask
* ``toxicity``        toxic spans and document scores
* ``token_counts``    byte-pair token counts without ids
* ``shingle_join``    near-duplicate texts by Jaccard similarity of word shingles
* ``vector_dedup``    near-duplicate embeddings by cosine similarity
* ``decontaminate``   benchmark passages inside training texts
* ``pii``             personal data
* ``secrets``         credentials and random-looking strings
* ``language``        language identification
* ``exact_dedup``     exact copies of texts
* ``whitening``       uncorrelated embedding components of variance one
* ``hard_negatives``  rows of other labels that score nearly as high as an anchor's positives
* ``jobs``            runnable jobs over a folder of tables
"""
