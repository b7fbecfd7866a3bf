"""Preparing text corpora for language-model training.

Each module holds one operation as a function of DataFrames, and a ``*_job`` that
applies it to a tables folder (``<tables_dir>/documents.parquet``, ``pages``, ...):

* ``language``        -- language of each text, by error-correcting output codes
* ``chunk_dedup``     -- exact duplicates, by recipes of content-defined chunks
* ``simhash``         -- near duplicates, by SimHash and tiled exact comparison
* ``paragraphs``      -- passages repeated across documents, by MinHash banding
* ``phrase_index``    -- benchmark passages in documents, by a positional index
* ``token_counts``    -- tokens per document
* ``packing``         -- training sequences that never cross documents
* ``token_files``     -- binary token files with Elias-Fano document boundaries
* ``warc``            -- web archives that store each payload once
* ``main_text``       -- the article text of web pages
* ``hard_negatives``  -- near rows of other labels, by blocks in Hilbert-curve order
* ``licenses``        -- license notices, by an exact set-similarity join
* ``manifest``        -- a Merkle tree over a table's rows, with proofs

Operations read only the columns they name, so further columns of the input, also
ones named like an output column, neither matter nor pass through.
"""
