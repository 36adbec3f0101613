"""Text preprocessing for LLM training: filtering, deduplication, scoring and tokenization.

All operators share these conventions. Documents have ``doc_id`` and ``text`` columns; embeddings
have ``vec_id`` and ``embedding``. Null text is treated as empty and invalid UTF-8 as U+FFFD, and
text is never truncated. Words are delimited by ASCII whitespace. Empty input produces an empty
result with the usual schema. When an operator passes other columns through, any that share a name
with an output column are overwritten; no other name collisions are possible.
"""
