"""Operations of a training-data pipeline over large text tables.

Each module is one operator on tables of documents: toxicity, shingle_join,
licenses, exact_dedup, line_dedup, personal_data, sequence_model, secrets,
decontaminate and byte_pairs. ``queries`` runs each over the tables of a source
folder; words, exchange and components hold what several of them share.
"""
