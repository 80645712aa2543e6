"""Jobs that turn a raw text corpus into training data.

Each module holds one operator as functions of DataFrames, followed by the
job of ``(spark, tables_dir)`` that applies it to a whole table:
main-text extraction (``page_text``), toxicity scoring (``toxicity``),
source mixing (``mixture``), secret scanning (``secrets``), web archives
(``web_archive``), near-duplicate detection (``near_duplicates``), sharding
(``shards``), repetition rules (``repetition``), token counts
(``token_counts``), benchmark decontamination (``decontamination``), ranked
search (``lexical_search``), a similarity join (``shared_shingles``) and the
repair of conversations (``conversations``).
"""
