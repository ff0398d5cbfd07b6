"""Text-corpus preparation: near-duplicates, licences, toxicity, personal data,
fingerprints, benchmark leaks, quality, tokens, language-model scores, repeats,
collocations, shared openings of conversations and URL verdicts.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any further
columns) and returns a DataFrame; ``stockplan.llm.queries`` applies them to stored tables.
"""
