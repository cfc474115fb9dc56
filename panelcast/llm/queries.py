"""Corpus jobs over a data folder, each ``job(spark, data_dir) -> DataFrame``."""

from panelcast.llm.language_id import document_languages
from panelcast.llm.licences import document_licences
from panelcast.llm.mixing import document_mix
from panelcast.llm.near_copies import document_near_copies
from panelcast.llm.personal_data import document_personal_data
from panelcast.llm.sampled_pieces import document_pieces
from panelcast.llm.sharding import document_shards
from panelcast.llm.token_lengths import document_context_limits
from panelcast.llm.topk_search import similar_embeddings

__all__ = ["document_context_limits", "document_languages", "document_licences", "document_mix",
           "document_near_copies", "document_personal_data", "document_pieces", "document_shards", "similar_embeddings"]
